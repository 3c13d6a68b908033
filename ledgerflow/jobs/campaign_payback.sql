WITH elements AS (
    SELECT endpoint, fetched_at, page_id, UNNEST(json_extract(body, '$.data[*]')) AS r, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS i FROM crm_pages
),
latest AS (
    SELECT *, CASE endpoint WHEN 'opportunities' THEN r->>'opportunity_id' ELSE r->>'spend_id' END AS id FROM elements
    WHERE endpoint IN ('opportunities', 'marketing_spend') AND id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY endpoint, id ORDER BY r->>'updated_at' DESC NULLS LAST, fetched_at DESC, page_id DESC, i DESC) = 1
),
accounts AS (
    SELECT r->>'account_id' AS account_id, r->>'campaign_id' AS campaign_id,
           COALESCE(TRY_CAST(r->>'close_date' AS DATE), CAST(LEFT(r->>'created_at', 10) AS DATE)) AS won
    FROM latest WHERE endpoint = 'opportunities' AND r->>'stage' = 'closed_won' AND account_id IS NOT NULL AND won IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY won, id) = 1
),
money AS (
    SELECT a.campaign_id, CAST(p.payment_date AS DATE) AS day,
           COALESCE(p.amount, 0) - COALESCE((SELECT SUM(f.amount) FROM refunds f WHERE f.payment_id = p.payment_id), 0) AS amount
    FROM payments p JOIN accounts a ON a.account_id = p.account_id AND CAST(p.payment_date AS DATE) >= a.won
    WHERE p.payment_status = 'succeeded' AND p.invoice_id IN (SELECT invoice_id FROM invoices WHERE status = 'paid')
),
running AS (SELECT campaign_id, day, SUM(SUM(amount)) OVER (PARTITION BY campaign_id ORDER BY day) AS so_far FROM money GROUP BY campaign_id, day),
spend AS (SELECT r->>'campaign_id' AS campaign_id, SUM(CAST(r->>'amount' AS DECIMAL(12,2))) AS spend FROM latest WHERE endpoint = 'marketing_spend' GROUP BY 1),
campaigns AS (SELECT campaign_id FROM spend UNION SELECT campaign_id FROM accounts),
totals AS (
    SELECT c.campaign_id, COALESCE((SELECT SUM(spend) FROM spend s WHERE s.campaign_id IS NOT DISTINCT FROM c.campaign_id), 0) AS spend,
           (SELECT COUNT(*) FROM accounts a WHERE a.campaign_id IS NOT DISTINCT FROM c.campaign_id) AS won,
           COALESCE((SELECT SUM(amount) FROM money m WHERE m.campaign_id IS NOT DISTINCT FROM c.campaign_id), 0) AS collected
    FROM campaigns c
)
SELECT campaign_id, CAST(spend AS DECIMAL(18,2)) AS marketing_spend, won AS won_accounts, CAST(collected AS DECIMAL(18,2)) AS collected_revenue,
       CASE WHEN spend > 0 THEN (SELECT MIN(day) FROM running r WHERE r.campaign_id IS NOT DISTINCT FROM t.campaign_id AND so_far >= t.spend) END AS payback_date,
       CASE WHEN spend > 0 THEN CAST(SIGN(collected) * ((ABS(CAST(collected * 100 AS HUGEINT)) * 20000 + CAST(spend * 100 AS HUGEINT)) // (2 * CAST(spend * 100 AS HUGEINT))) AS DECIMAL(18,0)) * 0.0001 END AS payback_rate
FROM totals t
