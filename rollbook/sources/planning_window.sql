-- uses: run
WITH this_week AS (
    SELECT min(start_of_week) AS week_start FROM timeslots, run WHERE calendar_date = as_of::DATE
)
SELECT min(week_start) AS week_start,
       (min(calendar_date) FILTER (start_of_week > week_start))::TIMESTAMP AS horizon_start,
       (max(calendar_date) FILTER (start_of_week > week_start))::TIMESTAMP AS horizon_end
FROM timeslots, this_week
