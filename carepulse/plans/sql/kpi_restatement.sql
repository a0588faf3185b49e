, versions AS (
    SELECT DISTINCT id, recorded_at, date_in, date_out, branch, hospital_care, room, doctor, surgery, lab,
           drug_brands, drug_qty, admin, cogs,
           lead(recorded_at) OVER (PARTITION BY id ORDER BY recorded_at) AS replaced_at
    FROM (SELECT DISTINCT * FROM hospital_visits) t
),
number_text AS (
    SELECT *, trim(drug_qty) AS qty_text, trim(admin) AS admin_text, trim(cogs) AS cogs_text FROM versions
),
version_charges AS (
    SELECT v.id, v.recorded_at, v.replaced_at, v.date_out, br.branch_name,
           (v.date_out - v.date_in + 1) * (care.price + coalesce(room.price, 0) + coalesce(food.price, 0) + coalesce(doc.price, 0))
             + coalesce(sur.price, 0) + coalesce(lab.price, 0)
             + coalesce(drug.price, 0) * coalesce(CASE WHEN regexp_matches(qty_text, '^[+-]?[0-9]+(\.0+)?$')
                 THEN TRY_CAST(regexp_replace(qty_text, '\.0+$', '') AS INTEGER) END, 0)
             + coalesce(CASE WHEN regexp_matches(admin_text, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(admin_text AS DECIMAL(19,2)) END, 0) AS revenue,
           CASE WHEN regexp_matches(cogs_text, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(cogs_text AS DECIMAL(19,2)) END AS cogs,
           date_trunc('month', v.date_out) + INTERVAL 1 MONTH AS close
    FROM number_text v
    LEFT JOIN branches br ON br.branch_name = v.branch
    LEFT JOIN tariff_catalog care ON care.table_name = 'care_types' AND care.label = v.hospital_care
    LEFT JOIN tariff_catalog room ON room.price_name = 'room_price' AND room.label = v.room
    LEFT JOIN tariff_catalog food ON food.price_name = 'food_price' AND food.label = v.room
    LEFT JOIN tariff_catalog doc ON doc.table_name = 'doctor_tariffs' AND doc.label = v.doctor
    LEFT JOIN surgery_tariffs st ON st.surgery_type = v.surgery
    LEFT JOIN tariff_catalog sur ON sur.table_name = 'surgery_tariffs' AND sur.item_id = st.surgery_id
    LEFT JOIN tariff_catalog lab ON lab.table_name = 'lab_tariffs' AND lab.label = v.lab
    LEFT JOIN drug_brands db ON db.drug_brand = v.drug_brands
    LEFT JOIN tariff_catalog drug ON drug.table_name = 'drug_type_tariffs' AND drug.item_id = db.drug_type_id
),
counted AS (
    SELECT *, replaced_at IS NULL AS is_now,
           recorded_at < close::TIMESTAMPTZ AND (replaced_at IS NULL OR replaced_at >= close::TIMESTAMPTZ) AS is_close
    FROM version_charges WHERE branch_name IS NOT NULL AND date_out IS NOT NULL
)
SELECT branch_name, month(date_out)::INTEGER AS month, year(date_out)::INTEGER AS year,
       count(*) FILTER (WHERE is_close) AS visits_at_close, count(*) FILTER (WHERE is_now) AS visits_now,
       coalesce(sum(revenue) FILTER (WHERE is_close), 0)::DECIMAL(38,2) AS revenue_at_close,
       coalesce(sum(revenue) FILTER (WHERE is_now), 0)::DECIMAL(38,2) AS revenue_now,
       coalesce(sum(revenue - cogs) FILTER (WHERE is_close), 0)::DECIMAL(38,2) AS profit_at_close,
       coalesce(sum(revenue - cogs) FILTER (WHERE is_now), 0)::DECIMAL(38,2) AS profit_now
FROM counted WHERE is_close OR is_now GROUP BY ALL
