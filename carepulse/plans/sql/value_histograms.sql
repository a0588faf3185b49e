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
bins AS (
    SELECT st.column_name, b.bin::INTEGER AS bin,
           CASE WHEN st.hi = st.lo THEN st.lo ELSE st.lo + b.bin * ((st.hi - st.lo) / 20) END AS lower,
           CASE WHEN st.hi = st.lo THEN st.lo ELSE st.lo + (b.bin + 1) * ((st.hi - st.lo) / 20) END AS upper
    FROM st, range(20) b(bin) WHERE st.hi > st.lo OR b.bin = 0
),
placed AS (
    SELECT v.column_name, CASE WHEN st.hi = st.lo THEN 0 ELSE least(floor((v.value - st.lo) / ((st.hi - st.lo) / 20)), 19) END::INTEGER AS bin
    FROM vals v JOIN st USING (column_name)
)
SELECT bins.column_name, bins.bin, bins.lower, bins.upper, count(placed.bin)::BIGINT AS count
FROM bins LEFT JOIN placed ON placed.column_name = bins.column_name AND placed.bin = bins.bin
GROUP BY bins.column_name, bins.bin, bins.lower, bins.upper
