, stays AS (
    SELECT branch_name, room_type, date_in, date_out,
           unnest(generate_series(date_in, date_out, INTERVAL 1 DAY))::DATE AS day
    FROM billed WHERE hospital_care = 'Rawat Inap' AND branch_name IS NOT NULL AND date_out >= date_in
)
SELECT branch_name, room_type, day, count(*) AS patients,
       count(*) FILTER (WHERE day = date_in) AS admissions, count(*) FILTER (WHERE day = date_out) AS discharges
FROM stays GROUP BY ALL
