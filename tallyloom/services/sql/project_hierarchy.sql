WITH RECURSIVE projects AS (FROM work_items WHERE item_kind = 'Project'), descent AS (
    SELECT work_item_id, work_item_id AS root_project_id, item_name AS root_project_name, 0 AS depth
    FROM projects p
    WHERE NOT EXISTS (FROM projects parent WHERE parent.work_item_id = p.parent_project_id)
    UNION ALL
    SELECT child.work_item_id, root_project_id, root_project_name, depth + 1
    FROM descent JOIN projects child ON child.parent_project_id = descent.work_item_id
)
SELECT work_item_id AS project_id, root_project_id, root_project_name, depth,
    depth IS NULL AS in_loop
FROM projects LEFT JOIN descent USING (work_item_id)
