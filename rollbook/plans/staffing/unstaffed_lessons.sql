-- uses: lesson_occurrences, teaching_appointments, run
WITH coming AS (
    SELECT activity_id, lesson_start,
           NOT EXISTS (
               FROM staff_activities JOIN teaching_appointments ON staff_id = sa_activitystaff
               WHERE sa_activity = activity_id AND (a_end IS NULL OR a_end >= lesson_start)
           ) AS is_unstaffed
    FROM lesson_occurrences, run
    WHERE lesson_start >= as_of
)
SELECT activity_id,
       count(*) AS coming_lessons,
       count(*) FILTER (is_unstaffed) AS unstaffed,
       min(lesson_start) FILTER (is_unstaffed) AS first_unstaffed,
       (SELECT count(DISTINCT staff_id) FROM staff_activities JOIN staff ON staff_id = sa_activitystaff
        WHERE sa_activity = activity_id) AS linked_staff
FROM coming
GROUP BY activity_id
HAVING unstaffed > 0
