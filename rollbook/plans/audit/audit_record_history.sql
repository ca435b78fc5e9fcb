-- uses: known_changes
SELECT sat_id,
       row_number() OVER record AS version,
       arg_max(action, precedence) AS action,
       sat_start AS valid_from,
       lead(sat_start) OVER record AS valid_to
FROM known_changes
GROUP BY sat_id, sat_start
WINDOW record AS (PARTITION BY sat_id ORDER BY sat_start)
