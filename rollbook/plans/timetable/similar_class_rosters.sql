-- uses: class_rosters
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY class_id) AS size FROM class_rosters QUALIFY size >= 5)
SELECT a.class_id AS class_a, b.class_id AS class_b,
       count(*) AS shared_students,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (student_id)
WHERE a.class_id < b.class_id
GROUP BY a.class_id, b.class_id, a.size, b.size
HAVING similarity >= 0.5
