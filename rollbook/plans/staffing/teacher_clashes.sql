-- uses: staff_lessons
SELECT staff_id, a.activity_id AS activity_a, b.activity_id AS activity_b,
       a.lesson_start AS start_a, b.lesson_start AS start_b,
       date_diff('minute', greatest(start_a, start_b), least(a.lesson_end, b.lesson_end))::INT AS overlap_minutes
FROM staff_lessons a JOIN staff_lessons b USING (staff_id)
WHERE a.activity_id < b.activity_id AND a.lesson_start < b.lesson_end AND b.lesson_start < a.lesson_end
