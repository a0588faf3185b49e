SELECT jumlah_pasien, avg_review, total_revenue, total_profit FROM scored_index
