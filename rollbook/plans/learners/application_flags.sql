-- uses: student_cohort
SELECT StudentID,
       sc_id AS custom_id,
       if(sc_reference1 = 'Y', 'Yes', 'No') AS UKResidency,
       if(sc_reference2 = 'Y', 'Yes', 'No') AS OutsideUK,
       if(sc_reference3 = 'Y', 'Yes', 'No') AS VisaRestrict,
       if(sc_number1 = -1, 'Y', 'N') AS EHCP,
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'studentcode1' AND vc_code = sc_code1) AS "Custom Code 1",
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'studentcode5' AND vc_code = sc_code5) AS "Custom Code 5",
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'studentcode6' AND vc_code = sc_code6) AS "Custom Code 6",
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'studentcode7' AND vc_code = sc_code7) AS "Custom Code 7",
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'studentcode8' AND vc_code = sc_code8) AS "Custom Code 8"
FROM student_cohort
JOIN (SELECT student_id, unnest(customs, recursive := true) FROM students) ON student_id = StudentID
WHERE sc_type = 'AddApp'
