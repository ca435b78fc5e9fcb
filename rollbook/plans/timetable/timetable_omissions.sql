-- uses: lesson_slot_overlap, refresh_teacher_timetable, planning_window, current_year
WITH missing AS (
    SELECT * FROM lesson_slot_overlap
    JOIN timeslots USING (calendar_date, lesson_num)
    ANTI JOIN refresh_teacher_timetable USING (calendar_date, lesson_num, activity_id)
), explained AS (
    SELECT activity_id, calendar_date,
           CASE WHEN NOT EXISTS (
                    FROM staff_activities JOIN staff ON staff_id = sa_activitystaff WHERE sa_activity = a_id
                ) THEN 'no_staff'
                WHEN a_start <= ay_start THEN 'began_before_year'
                WHEN (a_end > horizon_start) IS NOT TRUE THEN 'ends_this_week'
                WHEN a_start > horizon_end THEN 'starts_on_last_day'
                WHEN strftime(a_end, '%H:%M') < strftime(a_start, '%H:%M') THEN 'overnight'
                ELSE 'ends_with_slot' END AS reason
    FROM missing JOIN activities ON a_id = activity_id, planning_window, current_year
    WHERE start_of_week >= week_start
)
SELECT activity_id, reason, count(*) AS missing_slots, min(calendar_date) AS first_date
FROM explained
GROUP BY activity_id, reason
