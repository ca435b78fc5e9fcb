-- uses: student_cohort, application_flags
WITH people AS (
    SELECT DISTINCT StudentID,
           coalesce(nullif(StudentGender, ''), 'Unknown') AS gender,
           coalesce(nullif(EthnicOrigin, ''), 'Unknown') AS ethnic_origin,
           CASE WHEN Age IS NULL THEN 'Unknown' WHEN Age < 19 THEN 'under 19' WHEN Age <= 24 THEN '19-24' ELSE '25+' END
               AS age_band,
           StudentID IN (SELECT StudentID FROM application_flags WHERE EHCP = 'Y') AS supported
    FROM student_cohort
)
SELECT gender, ethnic_origin, age_band,
       count(*) AS students,
       count(*) FILTER (supported) AS with_support_plan,
       count(*) / (SELECT count(*) FROM people) AS share
FROM people
GROUP BY CUBE (gender, ethnic_origin, age_band)
HAVING count(*) > 0
