-- uses: years
WITH applicants AS (
    SELECT DISTINCT student_id, ay_startyear, nullif(lower(trim(previous_school, ' ')), '') AS school,
           EXISTS (
               FROM enrolments WHERE e_student = student_id AND e_type = 'PR' AND e_start BETWEEN ay_start AND ay_end
           ) AS started
    FROM (SELECT student_id, previous_school, unnest(applications, recursive := true) FROM students)
    JOIN years ON sa_reference[:3] = right(ay_startyear::VARCHAR, 2) || '/'
)
SELECT ay_startyear, school, count(*) AS applicants, count(*) FILTER (started) AS enrolled,
       enrolled / count(*) AS conversion
FROM applicants
GROUP BY ay_startyear, school
