SELECT 'id_trx' AS column_name, count(*) FILTER (WHERE id_trx IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE id_trx IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'date_in' AS column_name, count(*) FILTER (WHERE date_in IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE date_in IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'date_out' AS column_name, count(*) FILTER (WHERE date_out IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE date_out IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'drug_qty' AS column_name, count(*) FILTER (WHERE drug_qty IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE drug_qty IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'admin_price' AS column_name, count(*) FILTER (WHERE admin_price IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE admin_price IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'cogs' AS column_name, count(*) FILTER (WHERE cogs IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE cogs IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'Durasi_Rawat' AS column_name, count(*) FILTER (WHERE Durasi_Rawat IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Durasi_Rawat IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'hospital_care' AS column_name, count(*) FILTER (WHERE hospital_care IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE hospital_care IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'infusion_cost' AS column_name, count(*) FILTER (WHERE infusion_cost IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE infusion_cost IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'room_type' AS column_name, count(*) FILTER (WHERE room_type IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE room_type IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'room_price' AS column_name, count(*) FILTER (WHERE room_price IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE room_price IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'food_price' AS column_name, count(*) FILTER (WHERE food_price IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE food_price IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'doctor_type' AS column_name, count(*) FILTER (WHERE doctor_type IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE doctor_type IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'doctor_price' AS column_name, count(*) FILTER (WHERE doctor_price IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE doctor_price IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'surgery_type' AS column_name, count(*) FILTER (WHERE surgery_type IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE surgery_type IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'surgery_price' AS column_name, count(*) FILTER (WHERE surgery_price IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE surgery_price IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'lab_name' AS column_name, count(*) FILTER (WHERE lab_name IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lab_name IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'lab_price' AS column_name, count(*) FILTER (WHERE lab_price IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lab_price IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'drug_brand' AS column_name, count(*) FILTER (WHERE drug_brand IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE drug_brand IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'drug_type' AS column_name, count(*) FILTER (WHERE drug_type IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE drug_type IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'drug_price' AS column_name, count(*) FILTER (WHERE drug_price IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE drug_price IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'branch_name' AS column_name, count(*) FILTER (WHERE branch_name IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE branch_name IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'patient_name' AS column_name, count(*) FILTER (WHERE patient_name IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE patient_name IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE gender IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE age IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'payment_name' AS column_name, count(*) FILTER (WHERE payment_name IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE payment_name IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'review_name' AS column_name, count(*) FILTER (WHERE review_name IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE review_name IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'revenue' AS column_name, count(*) FILTER (WHERE revenue IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE revenue IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
UNION ALL
SELECT 'profit' AS column_name, count(*) FILTER (WHERE profit IS NULL)::BIGINT AS missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE profit IS NULL) / count(*) END::DOUBLE AS missing_pct FROM billed
