WITH rt AS (SELECT payment_id, SUM(amount) AS refunded FROM refunds GROUP BY payment_id, account_id),
fact AS (
    SELECT p.payment_date, p.payment_status, COALESCE(rt.refunded, 0) > 0 AS has_refund
    FROM payments p LEFT JOIN rt ON p.payment_id = rt.payment_id
)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS metric_month,
       COUNT(*) AS attempted_payments,
       COUNT(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
       COUNT(*) FILTER (WHERE has_refund) AS refunded_payments
FROM fact
GROUP BY 1
