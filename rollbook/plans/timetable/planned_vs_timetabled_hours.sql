-- uses: student_cohort, attendance, lesson_occurrences
WITH planned AS (
    SELECT student_id, sum(greatest(mi_planlearnhoursyear1, 0)) AS hours
    FROM (SELECT DISTINCT e_student AS student_id, e_module FROM enrolments WHERE e_status = '1' AND e_type = 'CS')
    JOIN modules ON m_id = e_module
    GROUP BY ALL
), timetabled AS (
    SELECT student_id, sum(minutes) AS minutes FROM attendance JOIN lesson_occurrences USING (activity_id) GROUP BY ALL
)
SELECT student_id,
       coalesce(hours, 0)::DECIMAL(20, 2) AS planned_hours,
       coalesce(minutes, 0)::BIGINT AS timetabled_minutes,
       timetabled_minutes / 60 / nullif(planned_hours, 0) AS coverage
FROM (SELECT DISTINCT StudentID AS student_id FROM student_cohort)
LEFT JOIN planned USING (student_id)
LEFT JOIN timetabled USING (student_id)
