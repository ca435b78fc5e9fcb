-- uses: staged_occurrences, activity_headcount, planning_window
WITH placed AS (
    SELECT calendar_date, lesson_num, staged_occurrences.*
    FROM timeslots JOIN staged_occurrences
      ON least(activity_time, activity_end) < end_time AND greatest(activity_time, activity_end) >= start_time
    WHERE (start_time <= activity_time AND activity_time < end_time)
       OR (start_time < activity_end AND activity_end < end_time)
       OR (activity_time < start_time AND end_time < activity_end)
)
SELECT sa_id || '_' || (calendar_date - DATE '1900-01-01') || '_' || lesson_num AS date_key,
       week_number, calendar_date, lesson_num, day_of_week, activity_id, staff_id, no_of_students,
       preferred_name, surname, staff_reference,
       strftime(activity_time, '%H:%M:%S.%g') AS from_time,
       strftime(activity_end, '%H:%M:%S.%g') AS to_time,
       a_name AS activity_name, a_reference AS activity_ref, ma_activitymodule AS module_id,
       a_reference || ',' || staff_reference || ',' || no_of_students AS detls
FROM timeslots
LEFT JOIN placed USING (calendar_date, lesson_num)
LEFT JOIN activity_headcount USING (activity_id)
LEFT JOIN module_activities ON ma_activity = activity_id
WHERE start_of_week >= (SELECT week_start FROM planning_window)
