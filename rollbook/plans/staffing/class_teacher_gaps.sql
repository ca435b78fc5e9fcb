WITH running_days AS (
    SELECT m_id, unnest(generate_series(m_start::DATE, m_end::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM modules
    WHERE m_id IN (SELECT class_id FROM class_teachers UNION SELECT e_module FROM enrolments WHERE e_type = 'CL')
), uncovered AS (
    SELECT m_id, day, day - (row_number() OVER (PARTITION BY m_id ORDER BY day))::INT AS stretch
    FROM running_days
    WHERE NOT EXISTS (
        FROM class_teachers
        WHERE class_id = m_id AND staff_id IS NOT NULL
          AND from_date::DATE <= day AND (to_date IS NULL OR day <= to_date::DATE)
    )
)
SELECT m_id AS class_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM uncovered
GROUP BY m_id, stretch
