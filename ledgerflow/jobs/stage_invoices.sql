SELECT invoice_id, account_id, subscription_id, status AS invoice_status, invoice_date, due_date, currency,
       amount_due, amount_paid, created_at, updated_at
FROM invoices
