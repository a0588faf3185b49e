SELECT 'jumlah_pasien' AS column_name, min(jumlah_pasien)::DOUBLE AS min_value, max(jumlah_pasien)::DOUBLE AS max_value FROM scored_index
UNION ALL
SELECT 'avg_review' AS column_name, min(avg_review)::DOUBLE AS min_value, max(avg_review)::DOUBLE AS max_value FROM scored_index
UNION ALL
SELECT 'cogs' AS column_name, min(cogs)::DOUBLE AS min_value, max(cogs)::DOUBLE AS max_value FROM scored_index
UNION ALL
SELECT 'total_revenue' AS column_name, min(total_revenue)::DOUBLE AS min_value, max(total_revenue)::DOUBLE AS max_value FROM scored_index
UNION ALL
SELECT 'total_profit' AS column_name, min(total_profit)::DOUBLE AS min_value, max(total_profit)::DOUBLE AS max_value FROM scored_index
