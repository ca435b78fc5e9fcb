-- uses: current_year, lesson_occurrences
WITH checked AS (
    SELECT a_id AS activity_id, a_reference,
           CASE WHEN a_start IS NULL THEN 'no_start'
                WHEN a_end IS NULL THEN 'no_end'
                WHEN a_end < a_start THEN 'ends_before_start'
                WHEN a_weekpattern IS NULL OR a_weekpattern = '' THEN 'no_pattern'
                WHEN translate(a_weekpattern, '01', '') != '' THEN 'bad_character'
                WHEN strftime(a_end, '%H:%M') = strftime(a_start, '%H:%M') THEN 'zero_length'
                WHEN a_id NOT IN (SELECT activity_id FROM lesson_occurrences) THEN 'no_lessons'
                WHEN strftime(a_end, '%H:%M') < strftime(a_start, '%H:%M') THEN 'overnight' END AS fault
    FROM activities, current_year
    WHERE a_start IS NULL OR a_start BETWEEN ay_start AND ay_end
)
SELECT * FROM checked WHERE fault IS NOT NULL
