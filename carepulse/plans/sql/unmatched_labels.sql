SELECT * FROM (
SELECT 'branch' AS column_name, v.branch AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.branch IS NOT NULL AND v.branch <> '-' AND v.branch NOT IN (SELECT branch_name FROM branches) GROUP BY v.branch
UNION ALL
SELECT 'hospital_care' AS column_name, v.hospital_care AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.hospital_care IS NOT NULL AND v.hospital_care <> '-' AND v.hospital_care NOT IN (SELECT hospital_care FROM care_types) GROUP BY v.hospital_care
UNION ALL
SELECT 'room' AS column_name, v.room AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.room IS NOT NULL AND v.room <> '-' AND v.room NOT IN (SELECT room_type FROM room_tariffs) GROUP BY v.room
UNION ALL
SELECT 'doctor' AS column_name, v.doctor AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.doctor IS NOT NULL AND v.doctor <> '-' AND v.doctor NOT IN (SELECT doctor_type FROM doctor_tariffs) GROUP BY v.doctor
UNION ALL
SELECT 'surgery' AS column_name, v.surgery AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.surgery IS NOT NULL AND v.surgery <> '-' AND v.surgery NOT IN (SELECT surgery_type FROM surgery_tariffs) GROUP BY v.surgery
UNION ALL
SELECT 'lab' AS column_name, v.lab AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.lab IS NOT NULL AND v.lab <> '-' AND v.lab NOT IN (SELECT lab_name FROM lab_tariffs) GROUP BY v.lab
UNION ALL
SELECT 'drug_brands' AS column_name, v.drug_brands AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.drug_brands IS NOT NULL AND v.drug_brands <> '-' AND v.drug_brands NOT IN (SELECT drug_brand FROM drug_brands) GROUP BY v.drug_brands
UNION ALL
SELECT 'payment' AS column_name, v.payment AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.payment IS NOT NULL AND v.payment <> '-' AND v.payment NOT IN (SELECT payment_name FROM payment_methods) GROUP BY v.payment
UNION ALL
SELECT 'review' AS column_name, v.review AS label, count(*)::BIGINT AS visits FROM current_visits v WHERE v.review IS NOT NULL AND v.review <> '-' AND v.review NOT IN (SELECT review_name FROM review_labels) GROUP BY v.review
) u
