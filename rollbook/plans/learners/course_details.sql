-- Each funded live course with its programme enrolment and both modules, as whole rows.
-- uses: live_enrolments, years
SELECT course, programme, course_module, programme_module, years.ay_startyear AS prog_start_year
FROM live_enrolments course
JOIN live_enrolments programme ON programme.e_id = course.e_parent
JOIN modules course_module ON course_module.m_id = course.e_module
JOIN modules programme_module ON programme_module.m_id = programme.e_module
JOIN years ON programme.e_start BETWEEN ay_start AND ay_end
WHERE course.e_type = 'CS' AND programme.e_type = 'PR' AND programme.e_level IS NOT NULL
  AND (programme.e_level != 'TL' OR course.ei_ilraimtype = '5')
