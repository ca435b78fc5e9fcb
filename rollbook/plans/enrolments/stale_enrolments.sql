-- uses: run
WITH judged AS (
    SELECT child.e_id, child.e_student, child.e_module, child.e_type,
           CASE WHEN child.ei_q18m06 < as_of THEN 'actual_end'
                WHEN child.e_end < as_of THEN 'past_end'
                WHEN parent.e_status IN ('2', '3') THEN 'parent_closed' END AS reason,
           (as_of::DATE - CASE reason WHEN 'actual_end' THEN child.ei_q18m06 WHEN 'past_end' THEN child.e_end END::DATE)
               ::INT AS days_overdue
    FROM enrolments child LEFT JOIN enrolments parent ON parent.e_id = child.e_parent, run
    WHERE child.e_status = '1'
)
SELECT * FROM judged WHERE reason IS NOT NULL
