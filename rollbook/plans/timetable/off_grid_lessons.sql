-- uses: lesson_occurrences, lesson_slot_overlap
WITH shown AS (SELECT activity_id, lesson_start, sum(overlap_minutes) AS on_grid FROM lesson_slot_overlap GROUP BY ALL)
SELECT activity_id,
       count(*)::INT AS lessons,
       (count(*) - count(on_grid))::INT AS hidden_lessons,
       sum(minutes - coalesce(on_grid, 0))::BIGINT AS off_grid_minutes
FROM lesson_occurrences LEFT JOIN shown USING (activity_id, lesson_start)
GROUP BY activity_id
HAVING off_grid_minutes > 0
