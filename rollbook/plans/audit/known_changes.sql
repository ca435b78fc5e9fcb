-- Audit rows with a record, a time and a known action, and that action's precedence.
SELECT sat_id, sat_start, lower(trim(sat_action, ' ')) AS action,
       list_position(['insert', 'update', 'delete'], action) AS precedence
FROM audit_trail
WHERE sat_id IS NOT NULL AND sat_start IS NOT NULL AND action IN ('insert', 'update', 'delete')
