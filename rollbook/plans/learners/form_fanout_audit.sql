-- uses: learner_enrolment_form
SELECT student_id,
       (SELECT count(*) FROM student_cohort WHERE StudentID = student_id) AS periodic_rows,
       coalesce(len([form FOR form IN customs IF form.sc_type = 'AddApp']), 0) AS addapp_entries,
       (SELECT count(*) FROM programme_courses WHERE StudentID = student_id) AS courses,
       (SELECT count(*) FROM course_planned_hours WHERE StudentID = student_id) AS hours_rows,
       (SELECT count(*) FROM applications_for_year WHERE StudentID = student_id) AS application_rows,
       form_rows
FROM students
JOIN (SELECT StudentID AS student_id, count(*) AS form_rows FROM learner_enrolment_form GROUP BY ALL) USING (student_id)
WHERE form_rows > greatest(1, courses)
