-- uses: activity_moments, current_year
WITH lessons AS (
    SELECT a_id, date_trunc('minute', moment) AS lesson_start,
           ((date_diff('minute', a_start::TIME, a_end::TIME) + 1440) % 1440)::INT AS minutes
    FROM activity_moments, current_year
    WHERE moment BETWEEN ay_start AND ay_end
)
SELECT a_id AS activity_id, lesson_start, lesson_start + to_minutes(minutes) AS lesson_end, minutes,
       date_trunc('week', lesson_start)::DATE AS week_start
FROM lessons
WHERE minutes > 0
