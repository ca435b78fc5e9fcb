-- uses: activity_moments, planning_window, current_year
SELECT a_id AS activity_id, staff_id, moment AS activity_time,
       moment::DATE + date_trunc('minute', a_end)::TIME AS activity_end,
       sa_id, a_name, a_reference, preferred_name, surname, staff_reference
FROM activity_moments
JOIN staff_activities ON sa_activity = a_id
JOIN staff ON staff_id = sa_activitystaff, planning_window, current_year
WHERE a_start > ay_start AND a_end > horizon_start AND a_start <= horizon_end
