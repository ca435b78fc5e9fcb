-- uses: live_enrolments, current_year
WITH entries AS (
    SELECT e_id, epi_offthejobtraininghrs AS hours
    FROM (SELECT e_id, unnest(periodics, recursive := true) FROM enrolments), current_year
    WHERE epi_type = 'PH' AND epi_start BETWEEN ay_start AND ay_end
), programmes AS (
    SELECT e_id, e_student,
           (SELECT count(*) FROM live_enrolments WHERE e_parent = p.e_id AND e_type = 'CS' AND ei_ilraimtype = '5')
               AS main_aims,
           (SELECT count(*) FROM entries WHERE e_id = p.e_id) AS hours_entries,
           (SELECT coalesce(sum(hours), 0) FROM entries WHERE e_id = p.e_id)::DECIMAL(20, 2) AS total_hours
    FROM live_enrolments p
    WHERE e_type = 'PR' AND e_level = 'TL'
)
SELECT * FROM programmes WHERE NOT (main_aims = 1 AND hours_entries = 1 AND total_hours > 0)
