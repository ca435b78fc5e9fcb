-- uses: current_year, run
SELECT class_id, staff_id, from_date, to_date
FROM class_teachers, current_year, run
WHERE class_year = ay_startyear AND from_date < as_of AND as_of <= to_date
