WITH vals AS (
SELECT 'jumlah_pasien' AS column_name, jumlah_pasien::DOUBLE AS value FROM scored_index WHERE jumlah_pasien IS NOT NULL
UNION ALL
SELECT 'avg_review' AS column_name, avg_review::DOUBLE AS value FROM scored_index WHERE avg_review IS NOT NULL
UNION ALL
SELECT 'cogs' AS column_name, cogs::DOUBLE AS value FROM scored_index WHERE cogs IS NOT NULL
UNION ALL
SELECT 'total_revenue' AS column_name, total_revenue::DOUBLE AS value FROM scored_index WHERE total_revenue IS NOT NULL
UNION ALL
SELECT 'total_profit' AS column_name, total_profit::DOUBLE AS value FROM scored_index WHERE total_profit IS NOT NULL
),
st AS (
    SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
           min(value) AS lo, max(value) AS hi,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
           CASE WHEN count(*) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew
    FROM vals GROUP BY column_name
),
names AS (SELECT 'jumlah_pasien' AS column_name
UNION ALL
SELECT 'avg_review' AS column_name
UNION ALL
SELECT 'cogs' AS column_name
UNION ALL
SELECT 'total_revenue' AS column_name
UNION ALL
SELECT 'total_profit' AS column_name),
chosen AS (
    SELECT names.column_name, skew,
           CASE WHEN skew IS NOT NULL AND abs(skew) <= 0.5 THEN 'sigma' ELSE 'iqr' END AS method,
           CASE WHEN skew IS NOT NULL AND abs(skew) <= 0.5 THEN mean - 3 * sd ELSE q1 - 1.5 * (q3 - q1) END AS lower,
           CASE WHEN skew IS NOT NULL AND abs(skew) <= 0.5 THEN mean + 3 * sd ELSE q3 + 1.5 * (q3 - q1) END AS upper
    FROM names LEFT JOIN st USING (column_name)
),
total AS (SELECT count(*) AS n FROM scored_index)
SELECT c.column_name, c.skew AS skewness, c.method, c.lower, c.upper,
       coalesce((SELECT count(*) FROM vals v WHERE v.column_name = c.column_name AND (v.value < c.lower OR v.value > c.upper)), 0)::BIGINT AS outliers,
       CASE WHEN total.n > 0 THEN 100.0 * coalesce((SELECT count(*) FROM vals v WHERE v.column_name = c.column_name AND (v.value < c.lower OR v.value > c.upper)), 0) / total.n END AS outlier_pct
FROM chosen c, total
