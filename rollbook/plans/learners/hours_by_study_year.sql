-- uses: study_year_courses
SELECT StudentID, enrolment_id, student_offset, prog_offset, COLUMNS('^adj_')
FROM study_year_courses
