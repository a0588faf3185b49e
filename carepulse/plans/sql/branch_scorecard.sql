, rated AS (
    SELECT branch_name, month, year, 1 + 9 * norm_jumlah_pasien AS patients_rating,
           1 + 9 * norm_total_profit AS profit_rating, 1 + 9 * norm_avg_review AS review_rating,
           1 + 9 * score AS index_rating, 1 + 9 * score >= 7 - 1e-9 AS passed
    FROM scored_index
),
means AS (
    SELECT branch_name, avg(patients_rating) AS patients_rating, avg(profit_rating) AS profit_rating,
           avg(review_rating) AS review_rating
    FROM rated GROUP BY branch_name
),
overall AS (
    SELECT *, (patients_rating + profit_rating + review_rating) / 3 AS overall_rating FROM means
),
average AS (SELECT avg(overall_rating) AS average FROM overall)
SELECT o.*, overall_rating >= 7 - 1e-9 AS passed,
       CASE WHEN overall_rating > average + 1e-9 THEN 'above' WHEN overall_rating < average - 1e-9 THEN 'below'
            WHEN overall_rating IS NOT NULL THEN 'average' END AS standing,
       CASE WHEN patients_rating <= least(patients_rating, profit_rating, review_rating) + 1e-9 THEN 'patients'
            WHEN profit_rating <= least(patients_rating, profit_rating, review_rating) + 1e-9 THEN 'profit'
            WHEN review_rating IS NOT NULL THEN 'review' END AS weakest
FROM overall o, average
