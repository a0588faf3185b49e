SELECT * FROM monthly_kpis
