-- uses: staff_lessons, run
SELECT staff_id, activity_id, lesson_start, lesson_end, a_name AS activity_name
FROM staff_lessons JOIN staff USING (staff_id) JOIN activities ON a_id = activity_id, run
WHERE lesson_start >= as_of
