-- uses: course_details
WITH aims AS (SELECT * FROM valid_codes WHERE vc_domain = 'learningaim')
SELECT course.e_id AS enrolment_id,
       course.e_student AS StudentID,
       programme_aim.lld_awardorgcode AS LearningAimAwardingOrganisationCode,
       if(programme_aim.vc_code IS NULL AND course_aim.vc_name IS NOT NULL, course_aim.vc_name, course_module.m_name)
           AS LearningAimTitle,
       coalesce(programme_aim.vc_code, course_aim.vc_code) AS A09Q02M02LearningAimReference,
       coalesce(programme_module.m_name, course_module.m_name) AS ModuleName
FROM course_details
LEFT JOIN aims programme_aim ON programme_aim.vc_code = programme.ei_q02m02
LEFT JOIN aims course_aim ON course_aim.vc_code = course.ei_q02m02
