-- uses: course_details, years
SELECT course.e_id AS enrolment_id,
       course.e_student AS StudentID,
       course_module.m_id AS CourseId,
       ay_startyear AS session_year,
       (course.e_end::DATE - course.e_start::DATE)::INT AS enrolment_days,
       programme.ei_q17 AS planned_end,
       course.e_reason AS reason_for_fee_change
FROM course_details LEFT JOIN years ON yr_session_id = course_module.m_modulesession
