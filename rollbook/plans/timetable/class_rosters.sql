-- The current students of each class.
SELECT DISTINCT e_module AS class_id, e_student AS student_id
FROM enrolments
WHERE e_type = 'CL' AND e_status = '1' AND e_module IS NOT NULL AND e_student IS NOT NULL
