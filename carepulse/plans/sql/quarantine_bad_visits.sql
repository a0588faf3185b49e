, checked AS (
    SELECT id, list_sort(list_distinct(list_filter([
        CASE WHEN date_in IS NULL THEN 'date_in_missing' END,
        CASE WHEN date_out < date_in THEN 'dates_reversed' END,
        CASE WHEN age IS NOT NULL AND age <> '-' AND NOT regexp_matches(trim(age), '^[+-]?[0-9]+$') THEN 'age_invalid' END,
        CASE WHEN drug_qty IS NOT NULL AND drug_qty <> '-' AND NOT regexp_matches(trim(drug_qty), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'drug_qty_invalid' END,
        CASE WHEN admin IS NOT NULL AND admin <> '-' AND NOT regexp_matches(trim(admin), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'admin_invalid' END,
        CASE WHEN cogs IS NOT NULL AND cogs <> '-' AND NOT regexp_matches(trim(cogs), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'cogs_invalid' END,
        CASE WHEN branch IS NOT NULL AND branch <> '-' AND branch NOT IN (SELECT branch_name FROM branches) THEN 'branch_unknown' END,
        CASE WHEN hospital_care IS NOT NULL AND hospital_care <> '-' AND hospital_care NOT IN (SELECT hospital_care FROM care_types) THEN 'hospital_care_unknown' END,
        CASE WHEN room IS NOT NULL AND room <> '-' AND room NOT IN (SELECT room_type FROM room_tariffs) THEN 'room_unknown' END,
        CASE WHEN doctor IS NOT NULL AND doctor <> '-' AND doctor NOT IN (SELECT doctor_type FROM doctor_tariffs) THEN 'doctor_unknown' END,
        CASE WHEN surgery IS NOT NULL AND surgery <> '-' AND surgery NOT IN (SELECT surgery_type FROM surgery_tariffs) THEN 'surgery_unknown' END,
        CASE WHEN lab IS NOT NULL AND lab <> '-' AND lab NOT IN (SELECT lab_name FROM lab_tariffs) THEN 'lab_unknown' END,
        CASE WHEN drug_brands IS NOT NULL AND drug_brands <> '-' AND drug_brands NOT IN (SELECT drug_brand FROM drug_brands) THEN 'drug_brands_unknown' END,
        CASE WHEN payment IS NOT NULL AND payment <> '-' AND payment NOT IN (SELECT payment_name FROM payment_methods) THEN 'payment_unknown' END,
        CASE WHEN review IS NOT NULL AND review <> '-' AND review NOT IN (SELECT review_name FROM review_labels) THEN 'review_unknown' END
    ], lambda x: x IS NOT NULL))) AS failures
    FROM current_visits
)
SELECT id, failures FROM checked WHERE len(failures) > 0
