SELECT 'customers' AS child_table, c.customer_id AS child_id, c.account_id
FROM customers c
WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)
UNION ALL
SELECT 'subscriptions', s.subscription_id, s.account_id
FROM subscriptions s
WHERE s.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)
