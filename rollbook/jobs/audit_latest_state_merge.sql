-- uses: known_changes
SELECT sat_id, min(sat_start) AS first_change, max(sat_start) AS last_change,
       last(action ORDER BY sat_start, precedence) AS last_action, last_action = 'delete' AS is_deleted
FROM known_changes
GROUP BY sat_id
