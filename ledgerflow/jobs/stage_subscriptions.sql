SELECT subscription_id, account_id, plan_id, subscription_status, started_at, ended_at, cancelled_at, updated_at FROM subscriptions
