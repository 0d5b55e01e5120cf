-- The kept deliveries of time entries, each with its whole work item, project and customer.
WITH links AS (
    SELECT work_item_id, unnest(customer_links) AS link,
        generate_subscripts(customer_links, 1) AS place
    FROM work_items
), newest AS (
    SELECT DISTINCT ON (work_item_id) work_item_id AS link_entity_id, link.customer_id
    FROM links WHERE link.link_id IS NOT NULL ORDER BY work_item_id, link.link_id DESC, place
), kept AS (
    SELECT DISTINCT ON (t.timesheet_id, w.work_item_id)
        t.timesheet_id, w.work_item_id, p.work_item_id AS project_id, c.entry_id AS customer_id,
        n.link_entity_id, t.loaded_at, t AS entry, w AS item, p AS project, c AS client
    FROM timesheets t
    LEFT JOIN work_items w ON w.work_item_id = t.work_item_id
    LEFT JOIN (FROM work_items WHERE item_kind = 'Project') p
        ON p.work_item_id = coalesce(w.project_id, t.project_id)
    LEFT JOIN newest n ON n.link_entity_id = p.work_item_id
    LEFT JOIN (FROM service_directory WHERE entry_kind = 'Customer') c ON c.entry_id = n.customer_id
    ORDER BY t.timesheet_id, w.work_item_id, c.go_live_date IS NULL,
        p.work_item_id DESC NULLS LAST, t.loaded_at DESC
)
SELECT *, count(*) OVER (PARTITION BY project_id) AS project_rows
FROM kept WHERE project_id IS NOT NULL
