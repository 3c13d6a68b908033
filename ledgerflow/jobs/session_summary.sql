WITH staged AS (
    SELECT DISTINCT event_id, account_id, user_id, event_type, event_timestamp AS ts_text, session_id, device_type,
           country, feature_name, usage_count AS uc_text, report_type, prompt_location, cancellation_reason
    FROM product_events
),
typed AS (
    SELECT *, TRY_CAST(regexp_replace(ts_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS event_timestamp,
           TRY_CAST(substr(ts_text, 1, 10) AS DATE) AS event_date, TRY_CAST(uc_text AS INTEGER) AS usage_count
    FROM staged
)
SELECT session_id, MIN(account_id) AS account_id, MIN(user_id) AS user_id,
       MIN(event_timestamp) AS session_start, MAX(event_timestamp) AS session_end,
       CAST((epoch_us(MAX(event_timestamp)) - epoch_us(MIN(event_timestamp))) // 1000000 AS BIGINT) AS duration_seconds,
       COUNT(*) AS events, COUNT(DISTINCT event_type) AS event_types
FROM typed
WHERE session_id IS NOT NULL
GROUP BY session_id
