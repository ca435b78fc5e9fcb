-- uses: attendance, lesson_occurrences
SELECT student_id, activity_id, lesson_start, lesson_end, a_name AS activity_name,
       date_diff('minute', max(lesson_end) OVER earlier, lesson_start)::INT AS gap_minutes
FROM attendance JOIN lesson_occurrences USING (activity_id) JOIN activities ON a_id = activity_id
WHERE week_start = DATE '2025-01-13'
WINDOW earlier AS (
    PARTITION BY student_id, lesson_start::DATE ORDER BY lesson_start, activity_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
