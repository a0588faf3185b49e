WITH d AS (SELECT DISTINCT * FROM hospital_visits)
SELECT (SELECT count(*) FROM hospital_visits)::BIGINT AS total_rows,
       (SELECT count(*) FROM d)::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM hospital_visits) - (SELECT count(*) FROM d))::BIGINT AS repeats
