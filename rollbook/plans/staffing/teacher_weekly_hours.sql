-- uses: staff_lessons
WITH single_minutes AS (
    SELECT *, unnest(range(lesson_start, lesson_end, INTERVAL 1 MINUTE)) AS booked_minute FROM staff_lessons
), weeks AS (
    SELECT staff_id, week_start,
           count(*) FILTER (booked_minute = lesson_start) AS lessons,
           count(*) AS booked_minutes,
           count(DISTINCT booked_minute) AS contact_minutes
    FROM single_minutes GROUP BY ALL
)
SELECT *, (sum(contact_minutes) OVER (PARTITION BY staff_id ORDER BY week_start))::BIGINT AS contact_minutes_to_date
FROM weeks
