WITH rt AS (SELECT payment_id, SUM(amount) AS refunded FROM refunds GROUP BY payment_id, account_id),
fact AS (
    SELECT p.amount AS payment_amount, COALESCE(rt.refunded, 0) AS refunded_amount,
           p.amount - COALESCE(rt.refunded, 0) AS net_paid_amount
    FROM payments p LEFT JOIN rt ON p.payment_id = rt.payment_id
),
staged AS (
    SELECT DISTINCT event_id, account_id, user_id, event_type, event_timestamp AS ts_text, session_id, device_type,
           country, feature_name, usage_count, report_type, prompt_location, cancellation_reason
    FROM product_events
),
typed AS (
    SELECT TRY_CAST(regexp_replace(ts_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS event_timestamp
    FROM staged
),
counts AS (
    SELECT 1 AS pos, 'postgres' AS source_name, 'fact_payments' AS model_name, 'amount_non_negative' AS test_name,
           'warn' AS severity, COUNT(*) FILTER (WHERE net_paid_amount < 0) AS failed, COUNT(*) AS total,
           'Negative net payments understate collected revenue and distort commission payouts.' AS business_impact
    FROM fact
    UNION ALL
    SELECT 2, 'postgres', 'stg_postgres__subscriptions', 'valid_subscription_period', 'warn',
           COUNT(*) FILTER (WHERE ended_at < started_at), COUNT(*),
           'Subscriptions that end before they start misstate recurring revenue and churn.'
    FROM subscriptions
    UNION ALL
    SELECT 3, 'postgres', 'fact_payments', 'refund_not_greater_than_payment', 'warn',
           COUNT(*) FILTER (WHERE refunded_amount > payment_amount), COUNT(*),
           'Refunds above the payment amount overstate refunds and understate net revenue.'
    FROM fact
    UNION ALL
    SELECT 4, 'product_events', 'fact_product_events', 'event_timestamp_not_future', 'error',
           COUNT(*) FILTER (WHERE event_timestamp > TIMESTAMP '2026-07-01 00:00:00'), COUNT(*),
           'Future-dated events inflate product usage and adoption metrics.'
    FROM typed
)
SELECT DATE '2026-07-01' AS run_date, source_name, model_name, test_name, severity,
       CASE WHEN failed = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status,
       failed AS failed_records, total AS total_records,
       CASE WHEN total = 0 THEN NULL ELSE CAST(CAST((2 * CAST(failed AS HUGEINT) * 10000 + total) // (2 * total)
            AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS failure_rate,
       business_impact, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM counts
