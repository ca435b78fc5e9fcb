WITH edits AS (
    SELECT DISTINCT sat_id, sat_start FROM audit_trail
    WHERE sat_id IS NOT NULL AND sat_start IS NOT NULL AND lower(trim(sat_action, ' ')) = 'update'
), marked AS (
    SELECT *, sat_start > lag(sat_start) OVER (PARTITION BY sat_id ORDER BY sat_start) + INTERVAL 30 MINUTES AS opens
    FROM edits
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sat_id ORDER BY sat_start) AS session FROM marked
)
SELECT sat_id, min(sat_start) AS first_edit, max(sat_start) AS last_edit, count(*) AS edits
FROM numbered
GROUP BY sat_id, session
