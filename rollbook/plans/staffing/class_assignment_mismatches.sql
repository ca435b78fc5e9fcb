-- uses: current_assignments, current_year, run
WITH taking AS (
    SELECT sa_activitystaff AS staff_id, ma_activitymodule AS class_id, count(DISTINCT a_id) AS activities
    FROM activities JOIN staff_activities ON sa_activity = a_id JOIN module_activities ON ma_activity = a_id,
         current_year, run
    WHERE a_start < as_of AND as_of <= a_end
      AND (a_start BETWEEN ay_start AND ay_end OR a_end BETWEEN ay_start AND ay_end)
    GROUP BY ALL
), mismatches AS (
    SELECT staff_id, class_id, 'not_assigned' AS mismatch, activities
    FROM taking ANTI JOIN current_assignments USING (staff_id, class_id)
    UNION
    SELECT staff_id, class_id, 'not_timetabled', 0
    FROM current_assignments ANTI JOIN taking USING (staff_id, class_id)
)
SELECT * FROM mismatches WHERE staff_id IS NOT NULL AND class_id IS NOT NULL
