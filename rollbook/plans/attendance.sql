-- The activities that each student attends.
SELECT DISTINCT e_student AS student_id, ma_activity AS activity_id
FROM enrolments JOIN module_activities ON ma_activitymodule = e_module
WHERE e_status = '1' AND e_student IS NOT NULL
