-- uses: attendance, lesson_occurrences
WITH sharing AS (
    SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS students
    FROM attendance a JOIN attendance b USING (student_id)
    WHERE a.activity_id < b.activity_id
    GROUP BY ALL
)
SELECT activity_a, activity_b, students,
       count(*) AS clashing_lessons,
       min(greatest(a.lesson_start, b.lesson_start)) AS first_clash
FROM sharing
JOIN lesson_occurrences a ON a.activity_id = activity_a
JOIN lesson_occurrences b ON b.activity_id = activity_b
WHERE a.lesson_start < b.lesson_end AND b.lesson_start < a.lesson_end
GROUP BY ALL
