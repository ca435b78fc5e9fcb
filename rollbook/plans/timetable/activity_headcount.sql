-- uses: staff_occurrences
SELECT ma_activity AS activity_id, e_module AS module_id, count(DISTINCT e_student)::INT AS no_of_students
FROM module_activities JOIN enrolments ON e_module = ma_activitymodule
WHERE e_status = '1'
  AND ma_activity IN (SELECT activity_id FROM staff_occurrences)
  AND e_module IN (SELECT m_id FROM modules)
GROUP BY ALL
