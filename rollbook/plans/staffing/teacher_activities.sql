-- uses: appointed_teachers, current_year, run
WITH unfinished AS (
    SELECT activities.* FROM activities, current_year, run
    WHERE a_start BETWEEN ay_start AND ay_end AND (a_end IS NULL OR a_end >= as_of)
)
SELECT staff_id, m_reference, programme_year AS year_of_program, m_level AS class_level,
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'level' AND vc_code = m_level) AS level_group,
       a_id AS activity_id, a_start, a_end, a_name, a_weekpattern
FROM appointed_teachers
JOIN staff_activities ON sa_activitystaff = staff_id
JOIN unfinished ON a_id = sa_activity
LEFT JOIN module_activities ON ma_activity = a_id
LEFT JOIN modules ON m_id = ma_activitymodule
LEFT JOIN (SELECT m_id, unnest(year_of_program) AS programme_year FROM modules) USING (m_id)
