WITH days AS (
    SELECT unnest(generate_series(min(ay_start)::DATE - 1, max(ay_end)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM academic_years
), present AS (
    SELECT DISTINCT day, e_student
    FROM days JOIN enrolments ON e_start::DATE <= day AND day <= coalesce(e_end::DATE, 'infinity')
    WHERE e_type = 'PR' AND e_student IS NOT NULL
), compared AS (
    SELECT day, today.e_student AS today, yesterday.e_student AS yesterday
    FROM present today FULL JOIN (SELECT day + 1 AS day, e_student FROM present) yesterday USING (day, e_student)
)
SELECT day AS roll_date,
       count(today) AS on_roll,
       count(today) FILTER (yesterday IS NULL) AS joiners,
       count(yesterday) FILTER (today IS NULL) AS leavers
FROM days LEFT JOIN compared USING (day)
WHERE day > (SELECT min(day) FROM days)
GROUP BY day
