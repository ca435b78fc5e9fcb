-- uses: student_cohort
WITH supplied AS (
    SELECT student_id,
           dob::VARCHAR AS dob,
           nullif(trim(pd_uniquelearnerno, ' '), '9999999999') AS learner_number,
           if(trim(contact.student_address, ' ') != '', contact.student_postcode, NULL) AS address,
           concat(contact.mobile_number, contact.student_home_phone) AS phone,
           concat(nok.nok_phone, nok.nok2_phone) AS kin_phone,
           [form.sc_type FOR form IN customs IF form.sc_type = 'AddApp'][1] AS addapp
    FROM students
    WHERE student_id IN (SELECT StudentID FROM student_cohort)
)
SELECT student_id, item
FROM supplied UNPIVOT INCLUDE NULLS (text FOR item IN (dob, learner_number, address, phone, kin_phone, addapp))
WHERE text IS NULL OR trim(text, ' ') = ''
