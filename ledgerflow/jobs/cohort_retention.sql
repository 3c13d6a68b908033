WITH subs AS (
    SELECT account_id, CAST(started_at AS DATE) AS s, CAST(ended_at AS DATE) AS e
    FROM subscriptions WHERE started_at IS NOT NULL AND account_id IS NOT NULL
),
cohorts AS (SELECT account_id, CAST(date_trunc('month', MIN(s)) AS DATE) AS cohort_month FROM subs GROUP BY account_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_accounts FROM cohorts GROUP BY cohort_month),
grid AS (
    SELECT z.cohort_month, z.cohort_accounts, CAST(k AS INTEGER) AS months_since_start,
           CAST(z.cohort_month + to_months(CAST(k AS INTEGER)) AS DATE) AS m
    FROM sizes z, generate_series(0, datediff('month', z.cohort_month, DATE '2026-06-01')) AS g(k)
    WHERE z.cohort_month <= DATE '2026-06-01'
),
retained AS (
    SELECT g.cohort_month, g.months_since_start, COUNT(DISTINCT c.account_id) AS retained_accounts
    FROM grid g
    JOIN cohorts c ON c.cohort_month = g.cohort_month
    JOIN subs x ON x.account_id = c.account_id AND x.s <= last_day(g.m) AND (x.e IS NULL OR x.e >= g.m)
    GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since_start, g.cohort_accounts, COALESCE(r.retained_accounts, 0) AS retained_accounts,
       CAST(CAST((2 * CAST(COALESCE(r.retained_accounts, 0) AS HUGEINT) * 10000 + g.cohort_accounts) // (2 * g.cohort_accounts)
            AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS retention_rate
FROM grid g LEFT JOIN retained r ON g.cohort_month = r.cohort_month AND g.months_since_start = r.months_since_start
