-- uses: student_cohort, years, current_year
SELECT e_student AS StudentID,
       min(ay_startyear) AS from_year,
       min(ay_startyear) - (SELECT ay_startyear FROM current_year) AS student_offset
FROM enrolments JOIN years ON e_start BETWEEN ay_start AND ay_end
WHERE e_type = 'PR' AND e_status = '1' AND e_student IN (SELECT StudentID FROM student_cohort)
GROUP BY e_student
