-- uses: first_year_started, student_cohort
SELECT student_id,
       CASE WHEN student_status IS NULL OR student_status NOT IN ('0', '1') THEN 'status'
            WHEN category IS NULL THEN 'no_category'
            WHEN category IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') THEN 'excluded_category'
            WHEN student_id NOT IN (SELECT StudentID FROM student_cohort) THEN 'no_periodic'
            WHEN EXISTS (FROM enrolments WHERE e_student = student_id AND e_type = 'PR' AND e_status = '1')
                THEN 'start_outside_calendar'
            ELSE 'no_current_programme' END AS reason
FROM students
WHERE student_id NOT IN (SELECT StudentID FROM first_year_started)
