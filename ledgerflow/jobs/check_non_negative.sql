WITH rt AS (SELECT payment_id, SUM(amount) AS refunded FROM refunds GROUP BY payment_id, account_id)
SELECT 'payments.amount' AS checked_column, payment_id AS row_id, CAST(amount AS DECIMAL(18,2)) AS value FROM payments WHERE amount < 0
UNION ALL SELECT 'refunds.amount', refund_id, CAST(amount AS DECIMAL(18,2)) FROM refunds WHERE amount < 0
UNION ALL SELECT 'invoices.amount_due', invoice_id, CAST(amount_due AS DECIMAL(18,2)) FROM invoices WHERE amount_due < 0
UNION ALL SELECT 'invoices.amount_paid', invoice_id, CAST(amount_paid AS DECIMAL(18,2)) FROM invoices WHERE amount_paid < 0
UNION ALL SELECT 'plans.monthly_price', plan_id, CAST(monthly_price AS DECIMAL(18,2)) FROM plans WHERE monthly_price < 0
UNION ALL SELECT 'sales_targets.target_revenue', target_id, CAST(target_revenue AS DECIMAL(18,2)) FROM sales_targets WHERE target_revenue < 0
UNION ALL
SELECT 'fact_payments.net_paid_amount', p.payment_id, CAST(p.amount - COALESCE(rt.refunded, 0) AS DECIMAL(18,2))
FROM payments p LEFT JOIN rt ON p.payment_id = rt.payment_id
WHERE p.amount - COALESCE(rt.refunded, 0) < 0
