-- uses: project_risk_scores
WITH RECURSIVE nodes AS (FROM work_items WHERE item_kind = 'Project'), trees AS (
    SELECT work_item_id AS top, work_item_id AS member FROM nodes
    UNION
    SELECT top, work_item_id FROM trees JOIN nodes ON parent_project_id = member
)
SELECT top AS project_id, count(*) AS projects, coalesce(sum(total_hours), 0) AS total_hours,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(unbilled_value), 0) AS unbilled_value
FROM trees LEFT JOIN project_risk_scores r ON r.project_id = member GROUP BY top
