SELECT a_id AS activity_id, count(DISTINCT e_student)::INT AS no_of_students
FROM activities
LEFT JOIN module_activities ON ma_activity = a_id
LEFT JOIN modules ON m_id = ma_activitymodule
LEFT JOIN enrolments ON e_module = m_id AND e_status = '1'
GROUP BY a_id
