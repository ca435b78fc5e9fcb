-- uses: live_enrolments
SELECT course.e_id AS course_enrolment, programme.e_id AS programme_enrolment, course.e_student AS student_id,
       course.e_module AS course_id, programme.e_module AS programme_id, programme.e_level AS prog_level
FROM live_enrolments course JOIN live_enrolments programme ON programme.e_id = course.e_parent
WHERE course.e_type = 'CS' AND programme.e_type = 'PR' AND programme.e_level IS NOT NULL
  AND (programme.e_level != 'TL' OR course.ei_ilraimtype = '5')
