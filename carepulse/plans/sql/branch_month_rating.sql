, rated AS (
    SELECT branch_name, month, year, 1 + 9 * norm_jumlah_pasien AS patients_rating,
           1 + 9 * norm_total_profit AS profit_rating, 1 + 9 * norm_avg_review AS review_rating,
           1 + 9 * score AS index_rating, 1 + 9 * score >= 7 - 1e-9 AS passed
    FROM scored_index
)
SELECT * FROM rated
