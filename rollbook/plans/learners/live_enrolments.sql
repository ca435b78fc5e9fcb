-- uses: current_year
SELECT enrolments.*
FROM enrolments, current_year
WHERE e_status = '1' OR (e_status = '2' AND e_start BETWEEN ay_start AND ay_end)
