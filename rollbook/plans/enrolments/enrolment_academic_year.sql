-- uses: years, current_year
SELECT e_id, years.ay_startyear,
       years.ay_startyear - current_year.ay_startyear AS year_offset,
       (e_end::DATE - e_start::DATE)::INT AS enrolment_days,
       coalesce(e_status = '1' OR (e_status = '2' AND year_offset = 0), false) AS is_live
FROM enrolments JOIN years ON e_start BETWEEN years.ay_start AND years.ay_end, current_year
