WITH vals AS (
SELECT 'Durasi_Rawat' AS column_name, Durasi_Rawat::DOUBLE AS value FROM billed WHERE Durasi_Rawat IS NOT NULL
UNION ALL
SELECT 'drug_qty' AS column_name, drug_qty::DOUBLE AS value FROM billed WHERE drug_qty IS NOT NULL
UNION ALL
SELECT 'cogs' AS column_name, cogs::DOUBLE AS value FROM billed WHERE cogs IS NOT NULL
UNION ALL
SELECT 'revenue' AS column_name, revenue::DOUBLE AS value FROM billed WHERE revenue IS NOT NULL
UNION ALL
SELECT 'profit' AS column_name, profit::DOUBLE AS value FROM billed WHERE profit IS NOT NULL
),
st AS (
    SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
           min(value) AS lo, max(value) AS hi,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
           CASE WHEN count(*) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew
    FROM vals GROUP BY column_name
),
names AS (SELECT 'Durasi_Rawat' AS column_name
UNION ALL
SELECT 'drug_qty' AS column_name
UNION ALL
SELECT 'cogs' AS column_name
UNION ALL
SELECT 'revenue' AS column_name
UNION ALL
SELECT 'profit' AS column_name),
fences AS (SELECT column_name, q1, q2, q3, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM st)
SELECT names.column_name, f.q1, f.q2 AS median, f.q3, f.q3 - f.q1 AS iqr,
       (SELECT min(value) FROM vals v WHERE v.column_name = names.column_name AND v.value >= f.lo_f) AS lower_whisker,
       (SELECT max(value) FROM vals v WHERE v.column_name = names.column_name AND v.value <= f.hi_f) AS upper_whisker,
       coalesce((SELECT count(*) FROM vals v WHERE v.column_name = names.column_name AND (v.value < f.lo_f OR v.value > f.hi_f)), 0)::BIGINT AS outliers
FROM names LEFT JOIN fences f USING (column_name)
