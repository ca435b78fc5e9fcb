-- uses: current_year, run
SELECT student_id AS StudentID,
       ay_startyear AS AcademicYear,
       yr_session_id AS SessionId,
       student_reference AS StudentReference,
       category AS StudentCategory,
       title AS Title,
       surname AS StudentSurname,
       first_name AS StudentForenames,
       preferred_name AS StudentPreferredName,
       nationality_description AS StudentNationality,
       pd_uniquelearnerno AS ULN,
       rtrim(ethnicity_description, ' ')[6:] AS EthnicOrigin,
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'gender' AND vc_code = gender) AS StudentGender,
       (SELECT vc_name FROM valid_codes WHERE vc_domain = 'genderexpression' AND vc_code = gender_expression)
           AS StudentPreferredGender,
       previous_school AS PreviousSchoolName,
       dob AS DateOfBirth,
       (year(as_of) - year(dob) - (strftime(as_of, '%m%d') < strftime(dob, '%m%d'))::INT)::INT AS Age
FROM (SELECT *, unnest(periodics) AS periodic FROM students), current_year, run
WHERE periodic.spi_academicyear = ay_startyear
  AND periodic.spi_session = yr_session_id
  AND student_status IN ('0', '1')
  AND category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO')
