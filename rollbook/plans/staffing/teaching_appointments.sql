SELECT staff_id, staff_reference, a_end
FROM (SELECT staff_id, staff_reference, unnest(appointments, recursive := true) FROM staff)
WHERE a_grade = 'TE'
