-- uses: current_assignments
WITH seats AS (
    SELECT DISTINCT staff_id, class_id, e_student
    FROM current_assignments LEFT JOIN enrolments ON e_module = class_id AND e_status = '1'
    WHERE staff_id IS NOT NULL AND class_id IS NOT NULL
)
SELECT staff_id, count(DISTINCT class_id) AS classes, count(e_student) AS seats, max(class_size) AS largest_class,
       count(DISTINCT e_student) AS students
FROM (SELECT *, count(e_student) OVER (PARTITION BY staff_id, class_id) AS class_size FROM seats)
GROUP BY staff_id
