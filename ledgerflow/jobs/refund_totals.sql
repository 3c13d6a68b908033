SELECT payment_id, account_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS refunded_amount,
       MIN(refund_date) AS first_refund_date, MAX(refund_date) AS last_refund_date
FROM refunds
GROUP BY payment_id, account_id
