, f AS (SELECT quantile_cont(jumlah_pasien::DOUBLE, 0.25) AS jumlah_pasien_q1, quantile_cont(jumlah_pasien::DOUBLE, 0.75) AS jumlah_pasien_q3, quantile_cont(avg_review::DOUBLE, 0.25) AS avg_review_q1, quantile_cont(avg_review::DOUBLE, 0.75) AS avg_review_q3, quantile_cont(cogs::DOUBLE, 0.25) AS cogs_q1, quantile_cont(cogs::DOUBLE, 0.75) AS cogs_q3, quantile_cont(total_revenue::DOUBLE, 0.25) AS total_revenue_q1, quantile_cont(total_revenue::DOUBLE, 0.75) AS total_revenue_q3, quantile_cont(total_profit::DOUBLE, 0.25) AS total_profit_q1, quantile_cont(total_profit::DOUBLE, 0.75) AS total_profit_q3 FROM scored_index)
SELECT s.branch_name, s.month, s.year,
       CASE WHEN f.jumlah_pasien_q3 - f.jumlah_pasien_q1 = 0 OR f.jumlah_pasien_q1 IS NULL THEN s.jumlah_pasien::DOUBLE
            WHEN s.jumlah_pasien::DOUBLE < f.jumlah_pasien_q1 - 1.5 * (f.jumlah_pasien_q3 - f.jumlah_pasien_q1) THEN f.jumlah_pasien_q1 - 1.5 * (f.jumlah_pasien_q3 - f.jumlah_pasien_q1)
            WHEN s.jumlah_pasien::DOUBLE > f.jumlah_pasien_q3 + 1.5 * (f.jumlah_pasien_q3 - f.jumlah_pasien_q1) THEN f.jumlah_pasien_q3 + 1.5 * (f.jumlah_pasien_q3 - f.jumlah_pasien_q1)
            ELSE s.jumlah_pasien::DOUBLE END AS jumlah_pasien,
       CASE WHEN f.avg_review_q3 - f.avg_review_q1 = 0 OR f.avg_review_q1 IS NULL THEN s.avg_review::DOUBLE
            WHEN s.avg_review::DOUBLE < f.avg_review_q1 - 1.5 * (f.avg_review_q3 - f.avg_review_q1) THEN f.avg_review_q1 - 1.5 * (f.avg_review_q3 - f.avg_review_q1)
            WHEN s.avg_review::DOUBLE > f.avg_review_q3 + 1.5 * (f.avg_review_q3 - f.avg_review_q1) THEN f.avg_review_q3 + 1.5 * (f.avg_review_q3 - f.avg_review_q1)
            ELSE s.avg_review::DOUBLE END AS avg_review,
       CASE WHEN f.cogs_q3 - f.cogs_q1 = 0 OR f.cogs_q1 IS NULL THEN s.cogs::DOUBLE
            WHEN s.cogs::DOUBLE < f.cogs_q1 - 1.5 * (f.cogs_q3 - f.cogs_q1) THEN f.cogs_q1 - 1.5 * (f.cogs_q3 - f.cogs_q1)
            WHEN s.cogs::DOUBLE > f.cogs_q3 + 1.5 * (f.cogs_q3 - f.cogs_q1) THEN f.cogs_q3 + 1.5 * (f.cogs_q3 - f.cogs_q1)
            ELSE s.cogs::DOUBLE END AS cogs,
       CASE WHEN f.total_revenue_q3 - f.total_revenue_q1 = 0 OR f.total_revenue_q1 IS NULL THEN s.total_revenue::DOUBLE
            WHEN s.total_revenue::DOUBLE < f.total_revenue_q1 - 1.5 * (f.total_revenue_q3 - f.total_revenue_q1) THEN f.total_revenue_q1 - 1.5 * (f.total_revenue_q3 - f.total_revenue_q1)
            WHEN s.total_revenue::DOUBLE > f.total_revenue_q3 + 1.5 * (f.total_revenue_q3 - f.total_revenue_q1) THEN f.total_revenue_q3 + 1.5 * (f.total_revenue_q3 - f.total_revenue_q1)
            ELSE s.total_revenue::DOUBLE END AS total_revenue,
       CASE WHEN f.total_profit_q3 - f.total_profit_q1 = 0 OR f.total_profit_q1 IS NULL THEN s.total_profit::DOUBLE
            WHEN s.total_profit::DOUBLE < f.total_profit_q1 - 1.5 * (f.total_profit_q3 - f.total_profit_q1) THEN f.total_profit_q1 - 1.5 * (f.total_profit_q3 - f.total_profit_q1)
            WHEN s.total_profit::DOUBLE > f.total_profit_q3 + 1.5 * (f.total_profit_q3 - f.total_profit_q1) THEN f.total_profit_q3 + 1.5 * (f.total_profit_q3 - f.total_profit_q1)
            ELSE s.total_profit::DOUBLE END AS total_profit
FROM scored_index s, f
