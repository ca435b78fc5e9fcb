-- uses: lesson_occurrences, planning_window
WITH links AS (
    SELECT sa_activity AS activity_id, sa_activitystaff AS staff_id, min(sa_id) AS sa_id
    FROM staff_activities GROUP BY ALL
), classes AS (
    SELECT DISTINCT ma_activity AS activity_id, ma_activitymodule AS module_id
    FROM module_activities WHERE ma_activitymodule IS NOT NULL
), headcounts AS (
    SELECT activity_id, count(DISTINCT e_student) AS heads
    FROM classes JOIN modules ON m_id = module_id JOIN enrolments ON e_module = module_id
    WHERE e_status = '1' GROUP BY ALL
), bookings AS (
    SELECT *, coalesce(heads, 0)::INT AS no_of_students
    FROM lesson_occurrences
    JOIN activities ON a_id = activity_id
    JOIN links USING (activity_id)
    JOIN staff USING (staff_id)
    LEFT JOIN classes USING (activity_id)
    LEFT JOIN headcounts USING (activity_id)
)
SELECT sa_id || '_' || (calendar_date - DATE '1900-01-01') || '_' || lesson_num AS date_key,
       week_number, calendar_date, lesson_num, day_of_week, activity_id, staff_id, no_of_students,
       preferred_name, surname, staff_reference,
       strftime(lesson_start, '%H:%M:%S.%g') AS from_time,
       strftime(lesson_end, '%H:%M:%S.%g') AS to_time,
       a_name AS activity_name, a_reference AS activity_ref, module_id,
       a_reference || ',' || staff_reference || ',' || no_of_students AS detls
FROM timeslots LEFT JOIN bookings ON lesson_start < end_time AND lesson_end > start_time
WHERE start_of_week >= (SELECT week_start FROM planning_window)
