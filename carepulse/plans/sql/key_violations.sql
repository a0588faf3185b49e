WITH v AS (SELECT 1)
SELECT id, count(*)::BIGINT AS row_count, count(DISTINCT recorded_at)::BIGINT AS version_count
FROM hospital_visits GROUP BY id HAVING count(*) > 1
