SELECT 'id_trx' AS column_name, 1::INTEGER AS position, 'bigint' AS data_type, count(id_trx)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'date_in' AS column_name, 2::INTEGER AS position, 'date' AS data_type, count(date_in)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'date_out' AS column_name, 3::INTEGER AS position, 'date' AS data_type, count(date_out)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'drug_qty' AS column_name, 4::INTEGER AS position, 'int' AS data_type, count(drug_qty)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'admin_price' AS column_name, 5::INTEGER AS position, 'decimal(19,2)' AS data_type, count(admin_price)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'cogs' AS column_name, 6::INTEGER AS position, 'decimal(19,2)' AS data_type, count(cogs)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'Durasi_Rawat' AS column_name, 7::INTEGER AS position, 'int' AS data_type, count(Durasi_Rawat)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'hospital_care' AS column_name, 8::INTEGER AS position, 'string' AS data_type, count(hospital_care)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'infusion_cost' AS column_name, 9::INTEGER AS position, 'decimal(19,2)' AS data_type, count(infusion_cost)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'room_type' AS column_name, 10::INTEGER AS position, 'string' AS data_type, count(room_type)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'room_price' AS column_name, 11::INTEGER AS position, 'decimal(19,2)' AS data_type, count(room_price)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'food_price' AS column_name, 12::INTEGER AS position, 'decimal(19,2)' AS data_type, count(food_price)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'doctor_type' AS column_name, 13::INTEGER AS position, 'string' AS data_type, count(doctor_type)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'doctor_price' AS column_name, 14::INTEGER AS position, 'decimal(19,2)' AS data_type, count(doctor_price)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'surgery_type' AS column_name, 15::INTEGER AS position, 'string' AS data_type, count(surgery_type)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'surgery_price' AS column_name, 16::INTEGER AS position, 'decimal(19,2)' AS data_type, count(surgery_price)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'lab_name' AS column_name, 17::INTEGER AS position, 'string' AS data_type, count(lab_name)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'lab_price' AS column_name, 18::INTEGER AS position, 'decimal(19,2)' AS data_type, count(lab_price)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'drug_brand' AS column_name, 19::INTEGER AS position, 'string' AS data_type, count(drug_brand)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'drug_type' AS column_name, 20::INTEGER AS position, 'string' AS data_type, count(drug_type)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'drug_price' AS column_name, 21::INTEGER AS position, 'decimal(19,2)' AS data_type, count(drug_price)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'branch_name' AS column_name, 22::INTEGER AS position, 'string' AS data_type, count(branch_name)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'patient_name' AS column_name, 23::INTEGER AS position, 'string' AS data_type, count(patient_name)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'gender' AS column_name, 24::INTEGER AS position, 'string' AS data_type, count(gender)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'age' AS column_name, 25::INTEGER AS position, 'int' AS data_type, count(age)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'payment_name' AS column_name, 26::INTEGER AS position, 'string' AS data_type, count(payment_name)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'review_name' AS column_name, 27::INTEGER AS position, 'string' AS data_type, count(review_name)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'revenue' AS column_name, 28::INTEGER AS position, 'decimal(19,2)' AS data_type, count(revenue)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
UNION ALL
SELECT 'profit' AS column_name, 29::INTEGER AS position, 'decimal(19,2)' AS data_type, count(profit)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM billed
