SELECT e_id,
       first(e_id) OVER (copies ORDER BY e_status IS DISTINCT FROM '1', e_id) AS keep_id,
       count(*) OVER copies AS copies
FROM enrolments
WHERE e_student IS NOT NULL AND e_module IS NOT NULL AND e_type IS NOT NULL AND e_start IS NOT NULL
WINDOW copies AS (PARTITION BY e_student, e_module, upper(trim(e_type, ' ')), e_start::DATE)
QUALIFY e_id != keep_id
