-- uses: years
WITH cleaned AS (
    SELECT e_id, e_student, e_module, e_start, nullif(upper(trim(COLUMNS('^e_(type|status|level)$'), ' ')), '') AS '\0'
    FROM enrolments
)
SELECT e_id, e_type, e_status, e_level, ay_startyear,
       CASE WHEN (e_type IN ('PR', 'CS', 'CL')) IS NOT TRUE THEN 'type'
            WHEN (e_status IN ('1', '2', '3', '4')) IS NOT TRUE THEN 'status'
            WHEN e_type = 'PR' AND NOT EXISTS (FROM valid_codes WHERE vc_domain = 'level' AND vc_code = e_level)
                THEN 'level'
            WHEN e_student IS NULL THEN 'student'
            WHEN e_module IS NULL THEN 'module'
            WHEN ay_startyear IS NULL THEN 'start' END AS problem
FROM cleaned LEFT JOIN years ON e_start BETWEEN ay_start AND ay_end
