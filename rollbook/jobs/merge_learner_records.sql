-- uses: duplicate_learner_groups
WITH members AS (
    SELECT *, (SELECT count(*) FROM enrolments WHERE e_student = student_id) AS enrolled
    FROM students JOIN duplicate_learner_groups USING (student_id)
)
SELECT person_id AS student_id, count(*) AS records,
       arg_max(student_reference, members.student_id) FILTER (trim(student_reference, ' ') != '') AS student_reference,
       arg_max(surname, members.student_id) FILTER (trim(surname, ' ') != '') AS surname,
       arg_max(first_name, members.student_id) FILTER (trim(first_name, ' ') != '') AS first_name,
       arg_max(dob, members.student_id) AS dob,
       arg_max(pd_uniquelearnerno, members.student_id)
           FILTER (trim(pd_uniquelearnerno, ' ') NOT IN ('', '9999999999')) AS pd_uniquelearnerno,
       arg_max(student_status, members.student_id) FILTER (trim(student_status, ' ') != '') AS student_status,
       arg_max(p_personaddress, members.student_id) AS p_personaddress,
       sum(coalesce(len(applications), 0))::BIGINT AS application_count,
       sum(enrolled)::BIGINT AS enrolment_count,
       sum(if(members.student_id = person_id, 0, enrolled))::BIGINT AS moved_enrolments
FROM members
GROUP BY person_id
