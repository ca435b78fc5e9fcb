WITH RECURSIVE people AS (
    SELECT student_id, dob,
           nullif(nullif(lower(trim(pd_uniquelearnerno, ' ')), ''), '9999999999') AS number,
           nullif(lower(trim(contact.home_email_address, ' ')), '') AS email,
           nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(surname, ' ')), '') AS surname
    FROM students
), matches (one, other) AS (
    SELECT a.student_id, b.student_id FROM people a JOIN people b USING (number)
    UNION SELECT a.student_id, b.student_id FROM people a JOIN people b USING (email)
    UNION SELECT a.student_id, b.student_id FROM people a JOIN people b USING (first_name, surname, dob)
), reach (student_id, reached) AS (
    SELECT student_id, student_id FROM students
    UNION SELECT student_id, other FROM reach JOIN matches ON one = reached
)
SELECT student_id, min(reached) AS person_id, count(*) AS group_size FROM reach GROUP BY student_id
