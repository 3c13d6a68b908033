SELECT CAST(date_trunc('month', cancelled_at) AS DATE) AS metric_month,
       COUNT(DISTINCT account_id) AS churned_accounts, COUNT(DISTINCT subscription_id) AS churned_subscriptions
FROM subscriptions
WHERE cancelled_at IS NOT NULL
GROUP BY 1
