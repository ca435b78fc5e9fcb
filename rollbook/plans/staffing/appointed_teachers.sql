-- uses: teaching_appointments, run
SELECT staff_id, staff_reference,
       count(*)::INT AS appointments,
       if(count(a_end) = count(*), max(a_end), NULL) AS appointed_until
FROM teaching_appointments, run
WHERE a_end IS NULL OR a_end >= as_of
GROUP BY staff_id, staff_reference
