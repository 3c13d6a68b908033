SELECT refund_id, payment_id, account_id, refund_date, amount, reason AS refund_reason, created_at FROM refunds
