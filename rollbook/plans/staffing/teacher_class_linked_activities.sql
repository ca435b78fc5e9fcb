-- uses: assignment_activities
SELECT * EXCLUDE (links, copy) FROM (SELECT *, unnest(range(links)) AS copy FROM assignment_activities)
