-- Each current assignment with each running activity of its teacher, and the number of links between the two.
-- uses: current_assignments, current_year, run
SELECT current_assignments.*,
       a_id AS activity_id, a_name AS activity_name, a_start AS activity_start, a_end AS activity_end,
       a_weekpattern AS activity_weekpattern,
       (SELECT count(*) FROM module_activities WHERE ma_activity = a_id AND ma_activitymodule = class_id) AS links
FROM current_assignments
JOIN staff_activities ON sa_activitystaff = staff_id
JOIN activities ON a_id = sa_activity, current_year, run
WHERE a_start < as_of AND as_of <= a_end AND (a_start BETWEEN ay_start AND ay_end OR a_end BETWEEN ay_start AND ay_end)
