-- uses: teacher_activities, teacher_class_activities, learner_enrolment_form, refresh_teacher_timetable
SELECT 'teacher_activities' AS job, 1 AS attempt, count(*) AS row_count, count(DISTINCT staff_id) AS people
FROM teacher_activities
UNION ALL SELECT 'teacher_class_activities', 1, count(*), count(DISTINCT staff_id) FROM teacher_class_activities
UNION ALL SELECT 'learner_enrolment_form', 2, count(*), count(DISTINCT StudentID) FROM learner_enrolment_form
UNION ALL SELECT 'refresh_teacher_timetable', 2, count(*), count(DISTINCT staff_id) FROM refresh_teacher_timetable
