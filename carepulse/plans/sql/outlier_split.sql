, q AS (SELECT quantile_cont(revenue::DOUBLE, 0.25) AS q1, quantile_cont(revenue::DOUBLE, 0.75) AS q3 FROM billed WHERE revenue IS NOT NULL)
SELECT id_trx, revenue, CASE WHEN revenue::DOUBLE BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN 'inlier' ELSE 'outlier' END AS side
FROM billed, q WHERE revenue IS NOT NULL
