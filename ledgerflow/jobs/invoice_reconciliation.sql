WITH counted AS (SELECT payment_id, invoice_id, COALESCE(amount, 0) AS amount FROM payments WHERE payment_status = 'succeeded'),
matched AS (
    SELECT i.invoice_id, i.status, i.amount_paid, COALESCE(i.amount_paid, 0) AS paid, COALESCE(c.collected, 0) AS collected, COALESCE(c.n, 0) AS n
    FROM invoices i LEFT JOIN (SELECT invoice_id, SUM(amount) AS collected, COUNT(*) AS n FROM counted GROUP BY invoice_id) c ON i.invoice_id = c.invoice_id
),
judged AS (
    SELECT CASE WHEN status IS NOT DISTINCT FROM 'paid' AND n = 0 THEN 'paid_without_payment'
                WHEN status IS DISTINCT FROM 'paid' AND n > 0 THEN 'payment_on_unpaid'
                WHEN paid <> collected THEN 'amount_mismatch' END AS issue, *
    FROM matched
)
SELECT issue, invoice_id, NULL AS payment_id, status AS invoice_status, amount_paid, CAST(collected AS DECIMAL(18,2)) AS collected_amount,
       CAST(collected - paid AS DECIMAL(18,2)) AS difference
FROM judged WHERE issue IS NOT NULL
UNION ALL
SELECT 'payment_without_invoice', invoice_id, payment_id, NULL, NULL, amount, amount
FROM counted c WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = c.invoice_id)
