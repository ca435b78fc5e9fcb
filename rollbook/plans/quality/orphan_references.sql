WITH links (link, referring, keys) AS (
    SELECT 'enrolments.e_parent', list(e_parent), 'enrolment' FROM enrolments
    UNION ALL SELECT 'enrolments.e_student', list(e_student), 'student' FROM enrolments
    UNION ALL SELECT 'enrolments.e_module', list(e_module), 'module' FROM enrolments
    UNION ALL SELECT 'module_activities.ma_activity', list(ma_activity), 'activity' FROM module_activities
    UNION ALL SELECT 'module_activities.ma_activitymodule', list(ma_activitymodule), 'module' FROM module_activities
    UNION ALL SELECT 'staff_activities.sa_activity', list(sa_activity), 'activity' FROM staff_activities
    UNION ALL SELECT 'staff_activities.sa_activitystaff', list(sa_activitystaff), 'staff' FROM staff_activities
    UNION ALL SELECT 'class_teachers.class_id', list(class_id), 'module' FROM class_teachers
    UNION ALL SELECT 'class_teachers.staff_id', list(staff_id), 'staff' FROM class_teachers
), known (keys, id) AS (
    SELECT 'enrolment', e_id FROM enrolments
    UNION ALL SELECT 'student', student_id FROM students
    UNION ALL SELECT 'module', m_id FROM modules
    UNION ALL SELECT 'activity', a_id FROM activities
    UNION ALL SELECT 'staff', staff_id FROM staff
), orphans AS (
    SELECT link, id FROM (SELECT link, keys, unnest(referring) AS id FROM links) ANTI JOIN known USING (keys, id)
)
SELECT link,
       coalesce(len(referring), 0) AS total_rows,
       coalesce(len(referring) - list_count(referring), 0) AS null_rows,
       (SELECT count(id) FROM orphans WHERE link = links.link) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans WHERE link = links.link) AS orphan_ids
FROM links
