WITH staged AS (
    SELECT *, TRY_CAST(regexp_replace(ts_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS event_timestamp
    FROM (SELECT DISTINCT event_id, account_id, user_id, event_type, event_timestamp AS ts_text, session_id, device_type, country, feature_name,
                 usage_count, report_type, prompt_location, cancellation_reason FROM product_events)
),
starts AS (SELECT account_id, MIN(started_at) AS start FROM subscriptions WHERE account_id IS NOT NULL AND started_at IS NOT NULL GROUP BY account_id),
counted AS (
    SELECT account_id, start, EXISTS (SELECT 1 FROM subscriptions x WHERE x.account_id = s.account_id AND x.started_at <= start + INTERVAL 180 DAY
                                      AND (x.ended_at IS NULL OR x.ended_at > start + INTERVAL 180 DAY)) AS retained
    FROM starts s WHERE start >= TIMESTAMP '2025-01-01' AND start + INTERVAL 180 DAY <= TIMESTAMP '2026-07-01'
),
features AS (SELECT DISTINCT feature_name FROM staged WHERE event_type = 'use_core_feature' AND feature_name IS NOT NULL),
judged AS (
    SELECT f.feature_name, c.retained, EXISTS (
        SELECT 1 FROM staged e WHERE e.event_type = 'use_core_feature' AND e.feature_name = f.feature_name AND e.account_id = c.account_id
        AND e.event_timestamp >= c.start AND e.event_timestamp < c.start + INTERVAL 30 DAY) AS adopted
    FROM features f, counted c
),
counts AS (
    SELECT f.feature_name, COUNT(*) FILTER (adopted) AS a, COUNT(*) FILTER (adopted AND retained) AS ra,
           COUNT(*) FILTER (NOT adopted) AS o, COUNT(*) FILTER (NOT adopted AND retained) AS ro
    FROM features f LEFT JOIN judged j ON f.feature_name = j.feature_name GROUP BY f.feature_name
)
SELECT feature_name, a AS adopters, ra AS retained_adopters,
       CASE WHEN a > 0 THEN CAST((2 * CAST(ra AS HUGEINT) * 10000 + a) // (2 * a) AS DECIMAL(18,0)) * 0.0001 END AS adopter_retention_rate,
       o AS others, ro AS retained_others,
       CASE WHEN o > 0 THEN CAST((2 * CAST(ro AS HUGEINT) * 10000 + o) // (2 * o) AS DECIMAL(18,0)) * 0.0001 END AS other_retention_rate
FROM counts
