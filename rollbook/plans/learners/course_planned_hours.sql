-- uses: course_details, current_year
WITH entries AS (
    SELECT e_id, epi_offthejobtraininghrs AS hours
    FROM (SELECT e_id, e_level, unnest(periodics, recursive := true) FROM enrolments), current_year
    WHERE e_level = 'TL' AND epi_type = 'PH' AND epi_start BETWEEN ay_start AND ay_end
), exact AS (
    SELECT course, programme.e_level = 'TL' AS is_t_level, programme_module AS p, course_module AS c, hours,
           prog_start_year - (SELECT ay_startyear FROM current_year) AS began
    FROM course_details LEFT JOIN entries ON entries.e_id = programme.e_id
), measures AS (
    SELECT course.e_id AS enrolment_id,
           course.e_student AS StudentID,
           if(is_t_level, hours, c.mi_ilrplanlearnhours) AS ILRPlannedLearningHours,
           CASE WHEN is_t_level THEN if(began = 0, hours, 0)
                WHEN p.mi_planlearnhoursyear1 > 0 THEN p.mi_planlearnhoursyear1
                ELSE c.mi_planlearnhoursyear1 END AS PLHYear1,
           CASE WHEN is_t_level THEN if(began < 0, hours, 0)
                WHEN p.mi_planlearnhoursyear2 > 0 THEN p.mi_planlearnhoursyear2
                ELSE c.mi_planlearnhoursyear2 END AS PLHYear2,
           p.mi_ilrplaneephours AS ILRPlannedEmployabilityEnrichmentAndPastoralHours,
           if(p.mi_planothhoursyear1 > 0, p, c).mi_planothhoursyear1 AS EEPHoursYear1,
           if(p.mi_planothhoursyear2 > 0, p, c).mi_planothhoursyear2 AS EEPHoursYear2
    FROM exact
)
SELECT enrolment_id, StudentID, trunc(coalesce(COLUMNS('^(ILR|PLH|EEP).*'), 0))::INT AS '\0'
FROM measures
