-- uses: staged_occurrences
SELECT activity_id, staff_id, activity_time, activity_end FROM staged_occurrences
