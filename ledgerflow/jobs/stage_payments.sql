SELECT payment_id, invoice_id, account_id, payment_date, payment_status, payment_method, amount, currency,
       failure_reason, created_at
FROM payments
