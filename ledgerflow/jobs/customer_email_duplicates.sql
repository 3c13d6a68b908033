WITH n AS (
    SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email, account_id, is_deleted
    FROM customers
)
SELECT normalized_email, COUNT(*) AS customers, COUNT(DISTINCT account_id) AS accounts,
       COUNT(*) FILTER (WHERE is_deleted) AS deleted_customers
FROM n
WHERE normalized_email IS NOT NULL AND normalized_email <> ''
GROUP BY normalized_email
HAVING COUNT(*) >= 2
