WITH staged AS (
    SELECT *, TRY_CAST(regexp_replace(ts_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS event_timestamp
    FROM (SELECT DISTINCT event_id, account_id, user_id, event_type, event_timestamp AS ts_text, session_id, device_type, country, feature_name,
                 usage_count, report_type, prompt_location, cancellation_reason FROM product_events)
),
held AS (
    SELECT account_id, COUNT(*) FILTER (subscription_status IN ('active', 'past_due', 'trialing')) AS active,
           COALESCE(SUM(monthly_price) FILTER (subscription_status IN ('active', 'past_due')), 0) AS mrr,
           COUNT(*) FILTER (subscription_status IN ('active', 'past_due', 'trialing') AND cancelled_at IS NOT NULL) AS cancelled
    FROM subscriptions LEFT JOIN plans USING (plan_id) GROUP BY account_id
),
seen AS (
    SELECT account_id, MAX(event_timestamp) AS last_event_at, COUNT(*) FILTER (event_timestamp > TIMESTAMP '2026-06-01') AS recent,
           COUNT(*) FILTER (event_timestamp > TIMESTAMP '2026-06-01' AND event_type = 'cancellation_started') AS leaving
    FROM staged WHERE event_timestamp <= TIMESTAMP '2026-07-01' GROUP BY account_id
),
failed AS (
    SELECT account_id, COUNT(*) AS n FROM payments
    WHERE payment_status = 'failed' AND payment_date > TIMESTAMP '2026-06-01' AND payment_date <= TIMESTAMP '2026-07-01' GROUP BY account_id
)
SELECT a.account_id,
       CASE WHEN h.active IS NULL THEN 'never_subscribed' WHEN h.active = 0 THEN 'churned' WHEN h.cancelled > 0 OR COALESCE(s.leaving, 0) > 0 THEN 'churning'
            WHEN COALESCE(s.recent, 0) = 0 THEN 'inactive' ELSE 'active' END AS account_status,
       COALESCE(h.active, 0) AS active_subscriptions, COALESCE(h.mrr, 0) AS mrr, s.last_event_at, COALESCE(s.recent, 0) AS recent_events,
       COALESCE(f.n, 0) AS recent_failed_payments
FROM accounts a LEFT JOIN held h ON a.account_id = h.account_id LEFT JOIN seen s ON a.account_id = s.account_id LEFT JOIN failed f ON a.account_id = f.account_id
