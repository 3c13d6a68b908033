WITH attempts AS (
    SELECT p.*, i.status, COALESCE(i.amount_due, 0) AS due, ROW_NUMBER() OVER (PARTITION BY p.invoice_id ORDER BY payment_date, payment_id) AS n
    FROM payments p JOIN invoices i ON p.invoice_id = i.invoice_id
    WHERE payment_status IN ('succeeded', 'failed') AND payment_date IS NOT NULL
),
failed AS (
    SELECT f.invoice_id, f.payment_date, f.failure_reason, f.status, f.due,
           (SELECT MIN(s.payment_date) FROM attempts s WHERE s.invoice_id = f.invoice_id AND s.payment_status = 'succeeded') AS success
    FROM attempts f WHERE n = 1 AND payment_status = 'failed'
),
counts AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS failed_month, failure_reason, COUNT(*) AS failed_invoices, COUNT(success) AS recovered_invoices,
           COUNT(*) FILTER (success IS NULL AND status = 'uncollectible') AS lost_invoices, SUM(due) AS failed_amount,
           COALESCE(SUM(due) FILTER (success IS NOT NULL), 0) AS recovered_amount,
           SUM(datediff('day', CAST(payment_date AS DATE), CAST(success AS DATE))) AS days
    FROM failed GROUP BY 1, 2
)
SELECT failed_month, failure_reason, failed_invoices, recovered_invoices, lost_invoices, failed_amount, recovered_amount,
       CAST((2 * CAST(recovered_invoices AS HUGEINT) * 10000 + failed_invoices) // (2 * failed_invoices) AS DECIMAL(18,0)) * 0.0001 AS recovery_rate,
       CASE WHEN recovered_invoices > 0 THEN CAST((2 * CAST(days AS HUGEINT) * 100 + recovered_invoices) // (2 * recovered_invoices) AS DECIMAL(18,0)) * 0.01 END AS mean_recovery_days
FROM counts
