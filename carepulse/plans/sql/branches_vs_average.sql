, peers AS (
    SELECT year, month, avg(score) AS month_average FROM scored_index GROUP BY year, month
)
SELECT s.branch_name, s.month, s.year, s.score, p.month_average, s.score - p.month_average AS difference,
       CASE WHEN s.score - p.month_average > 1e-9 THEN 'above'
            WHEN s.score - p.month_average < -1e-9 THEN 'below'
            WHEN s.score IS NOT NULL THEN 'average' END AS standing
FROM scored_index s JOIN peers p USING (year, month)
