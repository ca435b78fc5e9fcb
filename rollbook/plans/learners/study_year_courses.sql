-- Each student on the form beside each of their courses' hours, in programme years and in their own.
-- uses: first_year_started, programme_courses, course_planned_hours
SELECT *,
       if(prog_offset = student_offset, PLHYear1, 0) AS adj_PLH1,
       CASE WHEN student_offset >= 0 THEN 0 WHEN prog_offset = 0 THEN PLHYear1 ELSE PLHYear2 END AS adj_PLH2,
       if(student_offset < -1, adj_PLH2, 0) AS adj_PLH3,
       if(prog_offset = student_offset, EEPHoursYear1, 0) AS adj_EEP1,
       CASE WHEN student_offset >= 0 THEN 0 WHEN prog_offset = 0 THEN EEPHoursYear1 ELSE EEPHoursYear2 END AS adj_EEP2,
       if(student_offset < -1, adj_EEP2, 0) AS adj_EEP3
FROM first_year_started
LEFT JOIN programme_courses USING (StudentID)
LEFT JOIN (SELECT * EXCLUDE (StudentID) FROM course_planned_hours) USING (enrolment_id)
