SELECT count(*) FILTER (WHERE id_trx IS NULL OR date_in IS NULL OR date_out IS NULL OR drug_qty IS NULL OR admin_price IS NULL OR cogs IS NULL OR Durasi_Rawat IS NULL OR hospital_care IS NULL OR infusion_cost IS NULL OR room_type IS NULL OR room_price IS NULL OR food_price IS NULL OR doctor_type IS NULL OR doctor_price IS NULL OR surgery_type IS NULL OR surgery_price IS NULL OR lab_name IS NULL OR lab_price IS NULL OR drug_brand IS NULL OR drug_type IS NULL OR drug_price IS NULL OR branch_name IS NULL OR patient_name IS NULL OR gender IS NULL OR age IS NULL OR payment_name IS NULL OR review_name IS NULL OR revenue IS NULL OR profit IS NULL)::BIGINT AS rows_with_nulls, count(*)::BIGINT AS total_rows FROM billed
