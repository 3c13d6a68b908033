SELECT subscription_id, started_at, ended_at FROM subscriptions WHERE ended_at < started_at
