-- uses: run
SELECT student_id, p_personaddress AS address_id, min(sat_start) AS first_inserted,
       (min(as_of)::DATE - first_inserted::DATE)::INT AS days_at_address
FROM students JOIN audit_trail ON sat_id = p_personaddress, run
WHERE sat_action = 'insert' AND sat_start IS NOT NULL
  AND address IS NOT NULL AND address.a_start IS NULL AND (address.a_end IS NULL OR address.a_end >= as_of)
GROUP BY student_id, p_personaddress
