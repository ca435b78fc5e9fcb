SELECT ma_activity AS activity_id, count(DISTINCT e_student)::INT AS no_of_students, max(e_start) AS latest_start
FROM enrolments JOIN modules ON m_id = e_module JOIN module_activities ON ma_activitymodule = e_module
WHERE e_status = '1' AND e_student IS NOT NULL AND ma_activity IS NOT NULL
GROUP BY ma_activity
