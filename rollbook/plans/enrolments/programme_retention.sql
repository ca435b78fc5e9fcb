-- uses: years
SELECT ay_startyear,
       coalesce(vc_name, 'Unknown') AS level_group,
       count(*) AS starters,
       count(*) FILTER (e_status = '2') AS completed,
       count(*) FILTER (e_status = '3') AS withdrawn,
       1 - withdrawn / starters AS retention,
       (median(e_end::DATE - e_start::DATE) FILTER (e_status = '3' AND e_end::DATE >= e_start::DATE))::DOUBLE
           AS median_days_to_withdrawal
FROM enrolments
JOIN years ON e_start BETWEEN ay_start AND ay_end
LEFT JOIN valid_codes ON vc_domain = 'level' AND vc_code = e_level
WHERE e_type = 'PR'
GROUP BY ay_startyear, level_group
