-- uses: class_rosters, current_year
WITH RECURSIVE classes AS (
    SELECT m_id AS class_id FROM modules JOIN current_year ON m_modulesession = yr_session_id
    WHERE m_id IN (SELECT class_id FROM class_rosters)
), ties (one, other) AS (
    SELECT a.class_id, b.class_id FROM class_rosters a JOIN class_rosters b USING (student_id)
    UNION SELECT a.class_id, b.class_id FROM class_teachers a JOIN class_teachers b USING (staff_id)
), reach (class_id, reached) AS (
    SELECT class_id, class_id FROM classes
    UNION SELECT class_id, other FROM reach JOIN ties ON one = reached WHERE other IN (SELECT class_id FROM classes)
)
SELECT class_id, min(reached) AS block_id, count(*) AS block_classes FROM reach GROUP BY class_id
