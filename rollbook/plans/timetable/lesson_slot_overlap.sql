-- uses: lesson_occurrences
SELECT calendar_date, lesson_num, activity_id, lesson_start,
       if(activity_id IS NULL, NULL,
          date_diff('minute', greatest(lesson_start, start_time), least(lesson_end, end_time)))::INT AS overlap_minutes,
       NOT (lesson_start < start_time AND lesson_end = end_time) AS on_timetable
FROM timeslots LEFT JOIN lesson_occurrences ON lesson_start < end_time AND lesson_end > start_time
