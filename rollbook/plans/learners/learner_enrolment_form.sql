-- uses: student_cohort, study_year_courses, course_learning_aims
-- uses: application_flags, time_at_address, student_contact_sheet, applications_for_year
SELECT StudentID, AcademicYear, from_year AS startYear, prog_start_year,
       cohort.* EXCLUDE (StudentID, AcademicYear),
       flags.* EXCLUDE (StudentID, custom_id),
       TimeAtAddress,
       contacts.* EXCLUDE (StudentID),
       aims.* EXCLUDE (enrolment_id),
       COLUMNS('^(Programme|ProgActual|Course)'),
       COLUMNS('^(ILR|PLH|EEP)'),
       ApplicationId, ApplicationReference,
       NULL::INT AS EnrolmentStaffId, NULL::INT AS EnrolmentStaffReference,
       AcademicYear AS ay_startyear, from_year,
       COLUMNS('^adj_')
FROM student_cohort cohort
JOIN study_year_courses USING (StudentID)
JOIN student_contact_sheet contacts USING (StudentID)
LEFT JOIN (SELECT * EXCLUDE (StudentID) FROM course_learning_aims) aims USING (enrolment_id)
LEFT JOIN application_flags flags USING (StudentID)
LEFT JOIN time_at_address USING (StudentID)
LEFT JOIN applications_for_year USING (StudentID)
