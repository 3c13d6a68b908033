WITH rt AS (SELECT payment_id, SUM(amount) AS refunded FROM refunds GROUP BY payment_id, account_id),
fact AS (
    SELECT p.payment_id, p.account_id, p.payment_date, p.payment_status, i.status AS invoice_status,
           p.amount, COALESCE(rt.refunded, 0) AS refunded
    FROM payments p LEFT JOIN invoices i ON p.invoice_id = i.invoice_id LEFT JOIN rt ON p.payment_id = rt.payment_id
)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS metric_month,
       COUNT(*) AS paid_invoice_count, COUNT(DISTINCT account_id) AS paying_accounts,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS gross_revenue, CAST(SUM(refunded) AS DECIMAL(18,2)) AS refund_amount,
       CAST(SUM(amount - refunded) AS DECIMAL(18,2)) AS net_revenue
FROM fact
WHERE payment_status = 'succeeded' AND invoice_status = 'paid'
GROUP BY 1
