WITH rt AS (
    SELECT payment_id, account_id, SUM(amount) AS refunded_amount,
           MIN(refund_date) AS first_refund_date, MAX(refund_date) AS last_refund_date
    FROM refunds GROUP BY payment_id, account_id
)
SELECT p.payment_id, p.invoice_id, p.account_id, i.subscription_id, p.payment_date,
       CAST(date_trunc('month', p.payment_date) AS DATE) AS payment_month,
       p.payment_status, p.payment_method, p.amount AS payment_amount,
       CAST(COALESCE(rt.refunded_amount, 0) AS DECIMAL(18,2)) AS refunded_amount,
       CAST(p.amount - COALESCE(rt.refunded_amount, 0) AS DECIMAL(18,2)) AS net_paid_amount,
       i.status AS invoice_status, i.amount_due, i.amount_paid, rt.first_refund_date, rt.last_refund_date,
       COALESCE(p.payment_status = 'succeeded', FALSE) AS is_successful_payment,
       COALESCE(rt.refunded_amount, 0) > 0 AS has_refund,
       p.currency, p.created_at
FROM payments p
LEFT JOIN invoices i ON p.invoice_id = i.invoice_id
LEFT JOIN rt ON p.payment_id = rt.payment_id
