SELECT student_id AS StudentID,
       preferred_name || ' ' || surname || ' (' || student_reference || ')' AS StudentLabel,
       coalesce(s_criminalconvflag, 0) AS ConvictionFlag,
       coalesce(s_criminalconv, '') AS ConvictionDate,
       contact.student_address AS StudentAddress,
       contact.student_postcode AS StudentPostcode,
       contact.email_address AS StudentCollegeEmail,
       contact.home_email_address AS StudentEmailAddress,
       contact.mobile_number AS StudentMobileNumber,
       contact.student_home_phone AS StudentHomeNumber,
       nok.nok_relationship AS NOK1_Relation,
       nok.nok_first_name || ' ' || nok.nok_surname AS NOK1_Name,
       nok.nok_email AS NOK1_EmailAddress,
       nok.nok_phone AS NOK1_Number,
       nok.nok_address AS NOK1_PostalAddress,
       nok.nok_postcode AS NOK1_Postcode,
       nok.nok2_relationship AS NOK2_Relation,
       nok.nok2_first_name || ' ' || nok.nok2_surname AS NOK2_Name,
       nok.nok2_email AS NOK2_EmailAddress,
       nok.nok2_phone AS NOK2_Number,
       nok.nok2_address AS NOK2_PostalAddress,
       nok.nok2_postcode AS NOK2_Postcode
FROM students
