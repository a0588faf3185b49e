SELECT branch_name, hospital_care, month, year,
       count(DISTINCT identity)::BIGINT AS jumlah_pasien,
       avg(review_value)::DOUBLE AS avg_review,
       coalesce(sum(cogs), 0)::DECIMAL(38,2) AS cogs,
       coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue,
       coalesce(sum(profit), 0)::DECIMAL(38,2) AS total_profit
FROM kpi_input GROUP BY branch_name, hospital_care, month, year
