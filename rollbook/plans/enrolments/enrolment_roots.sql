-- Walks down from the ends of the chains. What no walk reaches hangs on a loop.
WITH RECURSIVE descent (e_id, top_id, depth) AS (
    SELECT e_id, e_id, 0 FROM enrolments WHERE e_parent IS NULL OR e_parent NOT IN (SELECT e_id FROM enrolments)
    UNION ALL
    SELECT child.e_id, top_id, depth + 1 FROM descent JOIN enrolments child ON child.e_parent = descent.e_id
)
SELECT enrolments.e_id,
       CASE WHEN top_id IS NULL THEN 'loop' WHEN root.e_id IS NULL THEN 'orphan' ELSE 'rooted' END AS outcome,
       root.e_id AS root_id, root.e_type AS root_type, root.e_module AS root_module,
       if(root.e_id IS NULL, NULL, depth) AS depth
FROM enrolments
LEFT JOIN descent USING (e_id)
LEFT JOIN enrolments root ON root.e_id = top_id AND root.e_parent IS NULL
