SELECT student_id AS StudentID, sa_id AS ApplicationId, sa_reference AS ApplicationReference
FROM (SELECT student_id, unnest(applications, recursive := true) FROM students)
WHERE sa_reference LIKE '24/%'
