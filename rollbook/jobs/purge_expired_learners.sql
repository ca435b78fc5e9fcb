WITH leavers AS (
    SELECT student_id, p_personaddress FROM students
    WHERE student_status IN ('2', '3')
      AND EXISTS (FROM enrolments WHERE e_student = student_id)
      AND NOT EXISTS (FROM enrolments WHERE e_student = student_id AND (e_end IS NULL OR e_end >= '2023-08-01'))
), erased AS (
    SELECT 'student' AS record_type, student_id AS record_id FROM leavers
    UNION
    SELECT 'enrolment', e_id FROM enrolments JOIN leavers ON e_student = student_id
    UNION
    SELECT 'address', p_personaddress FROM leavers
    WHERE p_personaddress IS NOT NULL AND NOT EXISTS (
        FROM students s
        WHERE s.p_personaddress = leavers.p_personaddress AND s.student_id NOT IN (SELECT student_id FROM leavers))
)
SELECT *, (SELECT count(*) FROM audit_trail WHERE sat_id = record_id) AS audit_rows FROM erased
