WITH runs AS (SELECT batch_id, MIN(fetched_at) AS run_at, ROW_NUMBER() OVER (ORDER BY MIN(fetched_at), batch_id) AS run FROM crm_pages GROUP BY batch_id),
elements AS (
    SELECT batch_id, fetched_at, page_id, UNNEST(json_extract(body, '$.data[*]')) AS r, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS i
    FROM crm_pages WHERE endpoint = 'opportunities'
),
versions AS (
    SELECT run, r->>'opportunity_id' AS id, r->>'stage' AS stage, CAST(r->>'amount' AS DECIMAL(12,2)) AS amount, CAST(r->>'probability' AS DECIMAL(5,2)) AS probability,
           r->>'updated_at' AS updated_at, e.fetched_at, page_id, i
    FROM elements e JOIN runs ON e.batch_id IS NOT DISTINCT FROM runs.batch_id WHERE r->>'opportunity_id' IS NOT NULL
),
states AS (
    SELECT runs.run, v.id, v.stage, v.amount, v.probability, v.stage IS NULL OR v.stage NOT IN ('closed_won', 'closed_lost') AS is_open
    FROM runs JOIN versions v ON v.run <= runs.run
    QUALIFY ROW_NUMBER() OVER (PARTITION BY runs.run, v.id ORDER BY v.updated_at DESC NULLS LAST, v.fetched_at DESC, v.page_id DESC, v.i DESC) = 1
)
SELECT runs.batch_id, runs.run_at, COUNT(*) FILTER (s.is_open) AS open_deals, CAST(COALESCE(SUM(s.amount) FILTER (s.is_open), 0) AS DECIMAL(18,2)) AS open_amount,
       CAST(ROUND(COALESCE(SUM(CAST(s.amount * s.probability AS DECIMAL(30,4)) * 0.01) FILTER (s.is_open), 0), 2) AS DECIMAL(18,2)) AS weighted_amount,
       COUNT(*) FILTER (s.is_open AND NOT COALESCE(p.is_open, FALSE)) AS added_deals,
       COUNT(*) FILTER (p.is_open AND s.stage = 'closed_won') AS won_deals, COUNT(*) FILTER (p.is_open AND s.stage = 'closed_lost') AS lost_deals
FROM runs LEFT JOIN states s ON s.run = runs.run LEFT JOIN states p ON p.run = runs.run - 1 AND p.id = s.id
GROUP BY runs.batch_id, runs.run_at
