SELECT date_trunc('hour', sat_start) AS hour_start,
       coalesce(nullif(lower(trim(sat_action, ' ')), ''), 'unknown') AS action,
       count(*) AS deliveries,
       count(DISTINCT (sat_id, sat_start)) AS changes
FROM audit_trail
WHERE sat_id IS NOT NULL AND sat_start IS NOT NULL
GROUP BY ALL
