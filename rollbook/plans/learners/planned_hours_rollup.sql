-- uses: programme_courses, course_planned_hours
WITH hours AS (
    SELECT enrolment_id, max(ILRPlannedLearningHours) AS hours FROM course_planned_hours GROUP BY enrolment_id
)
SELECT (3 - grouping(prog_start_year) - grouping(prog_level) - grouping(ProgrammeId))::INT AS depth,
       prog_start_year, prog_level, ProgrammeId,
       count(*) AS courses,
       count(DISTINCT StudentID) AS students,
       sum(hours.hours)::BIGINT AS learning_hours
FROM programme_courses JOIN hours USING (enrolment_id)
GROUP BY ROLLUP (prog_start_year, prog_level, ProgrammeId)
HAVING count(*) > 0
