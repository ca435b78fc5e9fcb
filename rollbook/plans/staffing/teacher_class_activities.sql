-- uses: assignment_activities
SELECT * EXCLUDE (links, copy) FROM (SELECT *, unnest(range(greatest(1, links))) AS copy FROM assignment_activities)
