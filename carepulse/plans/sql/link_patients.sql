, typed_people AS (
    SELECT id, date_in, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS person_name,
           CASE WHEN lower(trim(gender, ' ')) IN ('f', 'perempuan') THEN 'F'
                WHEN lower(trim(gender, ' ')) IN ('m', 'laki-laki') THEN 'M' END AS gender,
           CASE WHEN regexp_matches(trim(age), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(age) AS INTEGER) END AS age
    FROM current_visits
),
spans AS (
    SELECT id, person_name, gender, (date_in - to_years(age + 1))::DATE AS after_day,
           (date_in - to_years(age))::DATE AS latest
    FROM typed_people
    WHERE date_in IS NOT NULL AND age BETWEEN 0 AND 120 AND gender IS NOT NULL
      AND person_name NOT IN ('', '-', 'pasien umum')
),
births AS (
    SELECT person_name, gender, min(latest) AS birth_date FROM spans GROUP BY person_name, gender
    UNION ALL
    SELECT s.person_name, s.gender, min(s.latest)
    FROM births b JOIN spans s ON s.person_name = b.person_name AND s.gender = b.gender
    WHERE s.after_day >= b.birth_date GROUP BY s.person_name, s.gender
),
people AS (
    SELECT s.id, s.person_name, s.gender, min(b.birth_date) AS birth_date
    FROM spans s JOIN births b ON s.person_name = b.person_name AND s.gender = b.gender
     AND b.birth_date > s.after_day
    GROUP BY s.id, s.person_name, s.gender
)
SELECT v.id, p.person_name, p.gender, p.birth_date FROM current_visits v LEFT JOIN people p USING (id)
