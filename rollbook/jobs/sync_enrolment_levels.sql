WITH synced AS (
    SELECT e_id, e_module, if(m_id IS NULL, e_level, m_level) AS new_level, e_level AS old_level, m_id
    FROM enrolments LEFT JOIN modules ON m_id = e_module
)
SELECT e_id, e_module, new_level AS e_level, old_level,
       m_id IS NOT NULL AS matched, new_level IS DISTINCT FROM old_level AS changed
FROM synced
