WITH rt AS (SELECT payment_id, SUM(amount) AS refunded FROM refunds GROUP BY payment_id, account_id)
SELECT p.payment_id, p.amount AS payment_amount, CAST(COALESCE(rt.refunded, 0) AS DECIMAL(18,2)) AS refunded_amount
FROM payments p LEFT JOIN rt ON p.payment_id = rt.payment_id
WHERE COALESCE(rt.refunded, 0) > p.amount
