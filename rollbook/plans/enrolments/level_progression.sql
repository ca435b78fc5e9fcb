WITH programmes AS (
    SELECT e_student, e_start, e_status, coalesce(nullif(upper(trim(e_level, ' ')), ''), 'UNKNOWN') AS from_level
    FROM enrolments
    WHERE e_type = 'PR' AND e_student IS NOT NULL AND e_start IS NOT NULL
    QUALIFY e_id = min(e_id) OVER (PARTITION BY e_student, e_start)
), steps AS (
    SELECT *, lead(from_level) OVER (PARTITION BY e_student ORDER BY e_start) AS to_level FROM programmes
)
SELECT from_level, to_level, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share
FROM steps
WHERE e_status = '2'
GROUP BY from_level, to_level
