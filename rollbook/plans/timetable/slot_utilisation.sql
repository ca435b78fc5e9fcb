-- uses: lesson_occurrences, attendance, appointed_teachers
WITH running AS (
    SELECT DISTINCT calendar_date, lesson_num, activity_id
    FROM timeslots JOIN lesson_occurrences ON lesson_start < end_time AND lesson_end > start_time
), staffed AS (
    SELECT calendar_date, lesson_num, count(DISTINCT activity_id) AS activities,
           count(DISTINCT sa_activitystaff) AS people, count(DISTINCT staff_id) AS teachers
    FROM running
    LEFT JOIN staff_activities ON sa_activity = activity_id
    LEFT JOIN appointed_teachers ON staff_id = sa_activitystaff
    GROUP BY ALL
), attended AS (
    SELECT calendar_date, lesson_num, count(DISTINCT student_id) AS students
    FROM running JOIN attendance USING (activity_id) GROUP BY ALL
)
SELECT calendar_date, lesson_num,
       coalesce(activities, 0) AS running_activities,
       coalesce(people, 0) AS busy_staff,
       coalesce(students, 0) AS busy_students,
       (SELECT count(*) FROM appointed_teachers) - coalesce(teachers, 0) AS free_teachers
FROM timeslots
LEFT JOIN staffed USING (calendar_date, lesson_num)
LEFT JOIN attended USING (calendar_date, lesson_num)
