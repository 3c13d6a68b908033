SELECT CAST(m AS DATE) AS metric_month
FROM (SELECT date_trunc('month', MIN(payment_date)) AS lo, date_trunc('month', MAX(payment_date)) AS hi FROM payments) b,
     generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)
WHERE b.lo IS NOT NULL
