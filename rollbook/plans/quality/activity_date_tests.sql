-- uses: current_year, planning_window, run
SELECT a_id AS activity_id,
       a_end IS NULL OR a_end >= as_of AS not_ended,
       (a_start < as_of AND a_end >= as_of) IS TRUE AS in_progress,
       (a_start BETWEEN ay_start AND ay_end) IS TRUE AS starts_in_year,
       starts_in_year OR (a_end BETWEEN ay_start AND ay_end) IS TRUE AS endpoint_in_year,
       (a_start > ay_start AND a_end > horizon_start AND a_start <= horizon_end) IS TRUE AS in_horizon
FROM activities, current_year, planning_window, run
