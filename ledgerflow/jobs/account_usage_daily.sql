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
SELECT account_id, event_date, COUNT(*) AS total_events, COUNT(DISTINCT user_id) AS active_users,
       COUNT(DISTINCT session_id) AS sessions,
       COUNT(*) FILTER (WHERE event_type = 'login') AS login_events,
       COUNT(*) FILTER (WHERE event_type = 'use_core_feature') AS core_feature_events,
       COUNT(*) FILTER (WHERE event_type = 'create_project') AS project_created_events,
       COUNT(*) FILTER (WHERE event_type = 'invite_user') AS invite_user_events,
       COUNT(*) FILTER (WHERE event_type = 'export_report') AS export_report_events,
       COUNT(*) FILTER (WHERE event_type = 'upgrade_prompt_viewed') AS upgrade_prompt_viewed_events,
       COUNT(*) FILTER (WHERE event_type = 'billing_page_viewed') AS billing_page_viewed_events,
       COUNT(*) FILTER (WHERE event_type = 'cancellation_started') AS cancellation_started_events,
       CAST(COALESCE(SUM(usage_count), 0) AS BIGINT) AS total_feature_usage_count,
       MIN(event_timestamp) AS first_event_at, MAX(event_timestamp) AS last_event_at
FROM typed
GROUP BY account_id, event_date
