-- The lessons of each linked person.
-- uses: lesson_occurrences
SELECT DISTINCT sa_activitystaff AS staff_id, lesson_occurrences.*
FROM lesson_occurrences JOIN staff_activities ON sa_activity = activity_id
WHERE sa_activitystaff IS NOT NULL
