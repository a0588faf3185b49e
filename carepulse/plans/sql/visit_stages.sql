-- Reference SQL (DuckDB) for the nightly rebuild, stage by stage.
-- Tables are registered as views under their own names.
WITH RECURSIVE
feed_latest AS (
    SELECT id, max(recorded_at) AS latest FROM hospital_visits GROUP BY id
),
current_visits AS (
    SELECT DISTINCT v.* FROM hospital_visits v JOIN feed_latest l
      ON v.id = l.id AND v.recorded_at = l.latest
),
patients AS (
    SELECT row_number() OVER (ORDER BY patient_name ASC NULLS FIRST, gender ASC NULLS FIRST,
                                       age ASC NULLS FIRST)::BIGINT AS patient_id,
           patient_name, gender, age
    FROM (
        SELECT DISTINCT name AS patient_name, gender,
               CASE WHEN regexp_matches(trim(age), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(age) AS INTEGER) END AS age
        FROM current_visits
    ) t
),
patient_keys AS (
    SELECT patient_name, gender, min(patient_id) AS match_id, count(*) AS records
    FROM patients WHERE patient_name IS NOT NULL AND gender IS NOT NULL
    GROUP BY patient_name, gender
),
fact AS (
    SELECT v.id AS id_trx, v.date_in, v.date_out,
           coalesce(CAST(b.branch_id AS VARCHAR), v.branch) AS id_branch,
           coalesce(CAST(pk.match_id AS VARCHAR), v.name) AS id_patient,
           coalesce(CAST(c.hospitalcare_id AS VARCHAR), v.hospital_care) AS id_hospital_care,
           coalesce(CAST(r.room_id AS VARCHAR), v.room) AS id_room,
           coalesce(CAST(d.doctor_id AS VARCHAR), v.doctor) AS id_doctor,
           coalesce(CAST(s.surgery_id AS VARCHAR), v.surgery) AS id_surgery,
           coalesce(CAST(lb.lab_id AS VARCHAR), v.lab) AS id_lab,
           coalesce(CAST(db.drug_id AS VARCHAR), v.drug_brands) AS id_drug,
           v.drug_qty, v.admin AS admin_price, v.cogs,
           coalesce(CAST(pm.payment_id AS VARCHAR), v.payment) AS id_payment,
           coalesce(CAST(rv.review_id AS VARCHAR), v.review) AS id_review
    FROM current_visits v
    LEFT JOIN branches b ON v.branch = b.branch_name
    LEFT JOIN patient_keys pk ON v.name = pk.patient_name AND v.gender = pk.gender
    LEFT JOIN care_types c ON v.hospital_care = c.hospital_care
    LEFT JOIN room_tariffs r ON v.room = r.room_type
    LEFT JOIN doctor_tariffs d ON v.doctor = d.doctor_type
    LEFT JOIN surgery_tariffs s ON v.surgery = s.surgery_type
    LEFT JOIN lab_tariffs lb ON v.lab = lb.lab_name
    LEFT JOIN drug_brands db ON v.drug_brands = db.drug_brand
    LEFT JOIN payment_methods pm ON v.payment = pm.payment_name
    LEFT JOIN review_labels rv ON v.review = rv.review_name
),
fact_text AS (
    SELECT id_trx, date_in, date_out,
           trim(CASE WHEN id_branch = '-' THEN NULL ELSE id_branch END) AS id_branch,
           trim(CASE WHEN id_patient = '-' THEN NULL ELSE id_patient END) AS id_patient,
           trim(CASE WHEN id_hospital_care = '-' THEN NULL ELSE id_hospital_care END) AS id_hospital_care,
           trim(CASE WHEN id_room = '-' THEN NULL ELSE id_room END) AS id_room,
           trim(CASE WHEN id_doctor = '-' THEN NULL ELSE id_doctor END) AS id_doctor,
           trim(CASE WHEN id_surgery = '-' THEN NULL ELSE id_surgery END) AS id_surgery,
           trim(CASE WHEN id_lab = '-' THEN NULL ELSE id_lab END) AS id_lab,
           trim(CASE WHEN id_drug = '-' THEN NULL ELSE id_drug END) AS id_drug,
           trim(CASE WHEN drug_qty = '-' THEN NULL ELSE drug_qty END) AS drug_qty,
           trim(CASE WHEN admin_price = '-' THEN NULL ELSE admin_price END) AS admin_price,
           trim(CASE WHEN cogs = '-' THEN NULL ELSE cogs END) AS cogs,
           trim(CASE WHEN id_payment = '-' THEN NULL ELSE id_payment END) AS id_payment,
           trim(CASE WHEN id_review = '-' THEN NULL ELSE id_review END) AS id_review
    FROM fact
),
clean_fact AS (
    SELECT id_trx, date_in, date_out,
           CASE WHEN regexp_matches(id_branch, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_branch, '\.0+$', '') AS INTEGER) END AS id_branch,
           CASE WHEN regexp_matches(id_patient, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_patient, '\.0+$', '') AS BIGINT) END AS id_patient,
           CASE WHEN regexp_matches(id_hospital_care, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_hospital_care, '\.0+$', '') AS INTEGER) END AS id_hospital_care,
           CASE WHEN regexp_matches(id_room, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_room, '\.0+$', '') AS INTEGER) END AS id_room,
           CASE WHEN regexp_matches(id_doctor, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_doctor, '\.0+$', '') AS INTEGER) END AS id_doctor,
           CASE WHEN regexp_matches(id_surgery, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_surgery, '\.0+$', '') AS INTEGER) END AS id_surgery,
           CASE WHEN regexp_matches(id_lab, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_lab, '\.0+$', '') AS INTEGER) END AS id_lab,
           CASE WHEN regexp_matches(id_drug, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_drug, '\.0+$', '') AS INTEGER) END AS id_drug,
           CASE WHEN regexp_matches(drug_qty, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(drug_qty, '\.0+$', '') AS INTEGER) END AS drug_qty,
           CASE WHEN regexp_matches(admin_price, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(admin_price AS DECIMAL(19,2)) END AS admin_price,
           CASE WHEN regexp_matches(cogs, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(cogs AS DECIMAL(19,2)) END AS cogs,
           CASE WHEN regexp_matches(id_payment, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_payment, '\.0+$', '') AS INTEGER) END AS id_payment,
           CASE WHEN regexp_matches(id_review, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_replace(id_review, '\.0+$', '') AS INTEGER) END AS id_review
    FROM fact_text
),
tariff_catalog AS (
    SELECT table_name, item_id, label, price_name,
           coalesce(CASE WHEN regexp_matches(trim(replace(replace(raw, '$', ''), ',', '')), '^[+-]?[0-9]+(\.[0-9]+)?$')
                         THEN TRY_CAST(trim(replace(replace(raw, '$', ''), ',', '')) AS DECIMAL(19,2)) END,
                    0)::DECIMAL(19,2) AS price
    FROM (
        SELECT 'doctor_tariffs' AS table_name, doctor_id AS item_id, doctor_type AS label, 'doctor_price' AS price_name, doctor_price AS raw FROM doctor_tariffs
        UNION ALL SELECT 'surgery_tariffs', surgery_id, CASE WHEN surgery_type = 'Kusus' THEN 'Khusus' ELSE surgery_type END, 'surgery_price', surgery_price FROM surgery_tariffs
        UNION ALL SELECT 'lab_tariffs', lab_id, lab_name, 'lab_price', lab_price FROM lab_tariffs
        UNION ALL SELECT 'room_tariffs', room_id, room_type, 'room_price', room_price FROM room_tariffs
        UNION ALL SELECT 'room_tariffs', room_id, room_type, 'food_price', food_price FROM room_tariffs
        UNION ALL SELECT 'drug_type_tariffs', drug_type_id, drug_type, 'drug_price', drug_price FROM drug_type_tariffs
        UNION ALL SELECT 'care_types', hospitalcare_id, hospital_care, 'infusion_cost', infusion_cost FROM care_types
    ) t
),
billed_joined AS (
    SELECT f.id_trx, f.date_in, f.date_out,
           coalesce(f.drug_qty, 0) AS drug_qty,
           coalesce(f.admin_price, 0)::DECIMAL(19,2) AS admin_price,
           f.cogs,
           (f.date_out - f.date_in + 1)::INTEGER AS Durasi_Rawat,
           care.label AS hospital_care, care.price AS infusion_cost,
           room.label AS room_type, coalesce(room.price, 0)::DECIMAL(19,2) AS room_price,
           coalesce(food.price, 0)::DECIMAL(19,2) AS food_price,
           doc.label AS doctor_type, coalesce(doc.price, 0)::DECIMAL(19,2) AS doctor_price,
           sur.label AS surgery_type, coalesce(sur.price, 0)::DECIMAL(19,2) AS surgery_price,
           lab.label AS lab_name, coalesce(lab.price, 0)::DECIMAL(19,2) AS lab_price,
           db.drug_brand, drug.label AS drug_type, coalesce(drug.price, 0)::DECIMAL(19,2) AS drug_price,
           br.branch_name, p.patient_name, p.gender, p.age,
           pm.payment_name, rv.review_name
    FROM clean_fact f
    LEFT JOIN tariff_catalog care ON care.table_name = 'care_types' AND care.item_id = f.id_hospital_care
    LEFT JOIN tariff_catalog room ON room.table_name = 'room_tariffs' AND room.price_name = 'room_price' AND room.item_id = f.id_room
    LEFT JOIN tariff_catalog food ON food.table_name = 'room_tariffs' AND food.price_name = 'food_price' AND food.item_id = f.id_room
    LEFT JOIN tariff_catalog doc ON doc.table_name = 'doctor_tariffs' AND doc.item_id = f.id_doctor
    LEFT JOIN tariff_catalog sur ON sur.table_name = 'surgery_tariffs' AND sur.item_id = f.id_surgery
    LEFT JOIN tariff_catalog lab ON lab.table_name = 'lab_tariffs' AND lab.item_id = f.id_lab
    LEFT JOIN drug_brands db ON db.drug_id = f.id_drug
    LEFT JOIN tariff_catalog drug ON drug.table_name = 'drug_type_tariffs' AND drug.item_id = db.drug_type_id
    LEFT JOIN branches br ON br.branch_id = f.id_branch
    LEFT JOIN patients p ON p.patient_id = f.id_patient
    LEFT JOIN payment_methods pm ON pm.payment_id = f.id_payment
    LEFT JOIN review_labels rv ON rv.review_id = f.id_review
),
billed_visits AS (
    SELECT *,
           (Durasi_Rawat * (infusion_cost + room_price + food_price + doctor_price)
            + surgery_price + lab_price + drug_price * drug_qty + admin_price)::DECIMAL(19,2) AS revenue
    FROM billed_joined
),
billed AS (
    SELECT id_trx, date_in, date_out, drug_qty, admin_price, cogs, Durasi_Rawat, hospital_care,
           infusion_cost, room_type, room_price, food_price, doctor_type, doctor_price,
           surgery_type, surgery_price, lab_name, lab_price, drug_brand, drug_type, drug_price,
           branch_name, patient_name, gender, age, payment_name, review_name, revenue,
           (revenue - cogs)::DECIMAL(19,2) AS profit
    FROM billed_visits
),
kpi_input AS (
    SELECT *, month(date_out)::INTEGER AS month, year(date_out)::INTEGER AS year,
           patient_name || '_' || gender || '_' || coalesce(CAST(age AS VARCHAR), 'nan') AS identity,
           CASE review_name WHEN 'Sangat Tidak Puas' THEN 1.0 WHEN 'Tidak Puas' THEN 2.0
                WHEN 'Cukup Puas' THEN 3.0 WHEN 'Puas' THEN 4.0 WHEN 'Sangat Puas' THEN 5.0 END AS review_value
    FROM billed
    WHERE date_out IS NOT NULL AND branch_name IS NOT NULL
),
monthly_kpis AS (
    SELECT branch_name, month, year,
           count(DISTINCT identity)::BIGINT AS jumlah_pasien,
           avg(review_value)::DOUBLE AS avg_review,
           coalesce(sum(cogs), 0)::DECIMAL(38,2) AS cogs,
           coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue,
           coalesce(sum(profit), 0)::DECIMAL(38,2) AS total_profit
    FROM kpi_input GROUP BY branch_name, month, year
),
kpi_extent AS (
    SELECT min(jumlah_pasien)::DOUBLE AS lo_p, max(jumlah_pasien)::DOUBLE AS hi_p,
           min(total_profit)::DOUBLE AS lo_f, max(total_profit)::DOUBLE AS hi_f,
           min(avg_review)::DOUBLE AS lo_r, max(avg_review)::DOUBLE AS hi_r
    FROM monthly_kpis
),
performance_index AS (
    SELECT k.*,
           CASE WHEN e.hi_p = e.lo_p THEN CASE WHEN k.jumlah_pasien IS NOT NULL THEN 0.0 END
                ELSE (k.jumlah_pasien::DOUBLE - e.lo_p) / (e.hi_p - e.lo_p) END AS norm_jumlah_pasien,
           CASE WHEN e.hi_f = e.lo_f THEN CASE WHEN k.total_profit IS NOT NULL THEN 0.0 END
                ELSE (k.total_profit::DOUBLE - e.lo_f) / (e.hi_f - e.lo_f) END AS norm_total_profit,
           CASE WHEN e.hi_r = e.lo_r THEN CASE WHEN k.avg_review IS NOT NULL THEN 0.0 END
                ELSE (k.avg_review - e.lo_r) / (e.hi_r - e.lo_r) END AS norm_avg_review
    FROM monthly_kpis k, kpi_extent e
),
scored_index AS (
    SELECT *, 0.20 * norm_jumlah_pasien + 0.45 * norm_total_profit + 0.35 * norm_avg_review AS score
    FROM performance_index
)
