WITH forms AS (
    SELECT unnest(customs, recursive := true) FROM students
), uses (vc_domain, code) AS (
    SELECT 'gender', gender FROM students
    UNION ALL SELECT 'genderexpression', gender_expression FROM students
    UNION ALL SELECT replace(field, 'sc_', 'student'), code
              FROM forms UNPIVOT (code FOR field IN (sc_code1, sc_code5, sc_code6, sc_code7, sc_code8))
    UNION ALL SELECT 'level', m_level FROM modules
    UNION ALL SELECT 'learningaim', ei_q02m02 FROM enrolments
)
SELECT uses.vc_domain, code, count(*) AS uses, vc_code IS NOT NULL AS known, vc_name AS label
FROM uses LEFT JOIN valid_codes ON valid_codes.vc_domain = uses.vc_domain AND vc_code = code
WHERE code IS NOT NULL
GROUP BY ALL
