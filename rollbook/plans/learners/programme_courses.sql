-- uses: course_details, years
SELECT course.e_id AS enrolment_id,
       course.e_student AS StudentID,
       programme.e_level AS prog_level,
       programme_module.m_id AS ProgrammeId,
       programme_module.m_name AS ProgrammeModuleName,
       programme_module.m_reference AS ProgrammeModuleReference,
       programme_module.m_start AS ProgrammeStart,
       programme_module.m_end AS ProgrammeEnd,
       programme.ei_q18m06 AS ProgActualEnd,
       course_module.m_id AS CourseId,
       course_module.m_name AS CourseModuleName,
       course_module.m_reference AS CourseModuleReference,
       course_module.m_start AS CourseStart,
       course_module.m_end AS CourseEnd,
       prog_start_year,
       prog_start_year - ay_startyear AS prog_offset
FROM course_details LEFT JOIN years ON yr_session_id = course_module.m_modulesession
