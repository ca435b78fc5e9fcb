WITH spells AS (
    SELECT e_module, e_student, e_start::DATE AS first_day, coalesce(e_end::DATE, 'infinity') AS last_day
    FROM enrolments WHERE e_module IS NOT NULL
), rolls AS (
    SELECT e_module AS module_id,
           count(DISTINCT e_student) FILTER (DATE '2024-09-04' BETWEEN first_day AND last_day) AS old_students,
           count(DISTINCT e_student) FILTER (DATE '2025-01-15' BETWEEN first_day AND last_day) AS students
    FROM spells GROUP BY e_module
)
SELECT *,
       CASE WHEN old_students = 0 THEN 'insert' WHEN students = 0 THEN 'delete'
            WHEN students != old_students THEN 'update' ELSE 'keep' END AS action,
       if(action = 'keep', DATE '2024-09-04', DATE '2025-01-15') AS changed_on
FROM rolls
WHERE old_students > 0 OR students > 0
