-- uses: activity_moments
SELECT DISTINCT a_start AS actual_date, a_end AS actual_end, a_weekpattern AS week_pattern, moment AS mapped_date
FROM activity_moments
