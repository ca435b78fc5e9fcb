-- uses: refresh_teacher_timetable
WITH cells AS (
    SELECT staff_id, calendar_date, lesson_num,
           array_to_string(list_sort(list(DISTINCT coalesce(detls, '?'))), '|') AS cell
    FROM refresh_teacher_timetable
    WHERE staff_id IS NOT NULL
    GROUP BY staff_id, calendar_date, lesson_num
), days AS (
    SELECT staff_id, calendar_date, map(list(lesson_num), list(cell)) AS cells, count(*)::INT AS busy_slots
    FROM cells GROUP BY staff_id, calendar_date
)
SELECT staff_id, calendar_date,
       cells[1] AS lesson_1, cells[2] AS lesson_2, cells[3] AS lesson_3, cells[4] AS lesson_4, cells[5] AS lesson_5,
       cells[6] AS lesson_6, cells[7] AS lesson_7, cells[8] AS lesson_8, cells[9] AS lesson_9, cells[10] AS lesson_10,
       busy_slots
FROM days
