-- uses: student_cohort, run
SELECT student_id AS StudentID,
       address.a_name,
       address.a_reference,
       (as_of::DATE - coalesce(
           address.a_start,
           (SELECT min(sat_start) FROM audit_trail WHERE sat_id = p_personaddress AND sat_action = 'insert')
       )::DATE)::INT AS TimeAtAddress
FROM students, run
WHERE student_id IN (SELECT StudentID FROM student_cohort)
  AND p_personaddress IS NOT NULL
  AND address IS NOT NULL
  AND (address.a_end IS NULL OR address.a_end >= as_of)
