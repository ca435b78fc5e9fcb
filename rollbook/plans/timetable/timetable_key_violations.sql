-- uses: autumn_census AS run, staff_occurrences, activity_headcount
SELECT 'occurrence_key' AS rule, activity_id, staff_id, activity_time, count(*) AS copies
FROM staff_occurrences GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'headcount_key', activity_id, NULL, NULL, count(*)
FROM activity_headcount GROUP BY activity_id HAVING count(*) > 1
