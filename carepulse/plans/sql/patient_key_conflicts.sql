SELECT patient_name, gender, records::BIGINT AS records, match_id AS min_patient_id FROM patient_keys WHERE records > 1
