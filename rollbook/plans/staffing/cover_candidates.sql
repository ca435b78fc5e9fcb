-- uses: lesson_occurrences, staff_lessons, appointed_teachers
WITH experienced AS (
    SELECT DISTINCT activity_id, lesson_start, lesson_end, week_start, staff_id
    FROM lesson_occurrences
    JOIN module_activities ON ma_activity = activity_id
    JOIN modules attending ON attending.m_id = ma_activitymodule
    JOIN modules taught USING (m_reference)
    JOIN class_teachers ON class_id = taught.m_id
    JOIN appointed_teachers USING (staff_id)
    WHERE week_start = DATE '2025-01-13'
), free AS (
    SELECT activity_id, lesson_start, staff_id,
           (SELECT coalesce(sum(minutes), 0) FROM staff_lessons
            WHERE staff_id = e.staff_id AND week_start = e.week_start)::BIGINT AS week_minutes
    FROM experienced e
    ANTI JOIN staff_lessons own
      ON own.staff_id = e.staff_id AND own.lesson_start < e.lesson_end AND e.lesson_start < own.lesson_end
)
SELECT activity_id, lesson_start,
       (row_number() OVER (PARTITION BY activity_id, lesson_start ORDER BY week_minutes, staff_id))::INT AS choice,
       staff_id, week_minutes
FROM free
QUALIFY choice <= 3
