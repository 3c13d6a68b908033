WITH staged AS (
    SELECT *, TRY_CAST(regexp_replace(ts_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS event_timestamp
    FROM (SELECT DISTINCT event_id, account_id, user_id, event_type, event_timestamp AS ts_text, session_id, device_type, country, feature_name,
                 usage_count, report_type, prompt_location, cancellation_reason FROM product_events)
),
counted AS (SELECT account_id, created_at AS signup FROM accounts WHERE created_at >= TIMESTAMP '2025-01-01' AND created_at + INTERVAL 90 DAY <= TIMESTAMP '2026-07-01'),
steps AS (
    SELECT c.account_id, e.event_type, e.event_timestamp AS t FROM counted c JOIN staged e ON e.account_id = c.account_id
    AND e.event_timestamp >= c.signup AND e.event_timestamp < c.signup + INTERVAL 90 DAY
),
invited AS (SELECT account_id, MIN(t) AS t FROM steps WHERE event_type = 'invite_user' GROUP BY account_id),
projects AS (SELECT s.account_id, MIN(s.t) AS t FROM steps s JOIN invited i ON s.account_id = i.account_id AND s.t >= i.t WHERE event_type = 'create_project' GROUP BY s.account_id),
activated AS (SELECT DISTINCT s.account_id FROM steps s JOIN projects p ON s.account_id = p.account_id AND s.t >= p.t WHERE event_type = 'use_core_feature'),
counts AS (
    SELECT CAST(date_trunc('month', signup) AS DATE) AS signup_month, COUNT(*) AS accounts, COUNT(i.account_id) AS invited_accounts,
           COUNT(p.account_id) AS project_accounts, COUNT(a.account_id) AS activated_accounts
    FROM counted c LEFT JOIN invited i ON c.account_id = i.account_id LEFT JOIN projects p ON c.account_id = p.account_id
    LEFT JOIN activated a ON c.account_id = a.account_id GROUP BY 1
)
SELECT *, CAST((2 * CAST(activated_accounts AS HUGEINT) * 10000 + accounts) // (2 * accounts) AS DECIMAL(18,0)) * 0.0001 AS activation_rate FROM counts
