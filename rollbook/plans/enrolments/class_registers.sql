-- uses: class_rosters, student_contact_sheet, run
SELECT class_id, student_id,
       row_number() OVER (
           PARTITION BY class_id
           ORDER BY lower(trim(surname, ' ')) NULLS LAST, lower(trim(first_name, ' ')) NULLS LAST, student_id
       ) AS line_no,
       StudentLabel AS student_label,
       (year(as_of) - year(dob) - (strftime(as_of, '%m%d') < strftime(dob, '%m%d'))::INT)::INT AS age,
       CASE WHEN regexp_matches(nok.nok_phone, '[0-9]') THEN nok.nok_phone
            WHEN regexp_matches(nok.nok2_phone, '[0-9]') THEN nok.nok2_phone
            WHEN regexp_matches(contact.student_home_phone, '[0-9]') THEN contact.student_home_phone
       END AS emergency_phone
FROM class_rosters
JOIN students USING (student_id)
JOIN student_contact_sheet ON StudentID = student_id
JOIN modules ON m_id = class_id, run
