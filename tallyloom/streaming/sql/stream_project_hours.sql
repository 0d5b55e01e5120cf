-- uses: timesheet_upsert
SELECT p.work_item_id AS project_id, count(*) AS entries,
    coalesce(sum(duration_value), 0) AS logged_hours, p.service_hours,
    logged_hours > p.service_hours AS over_budget
FROM timesheet_upsert t LEFT JOIN work_items w ON w.work_item_id = t.work_item_id
JOIN work_items p ON p.work_item_id = coalesce(w.project_id, t.project_id)
WHERE p.item_kind = 'Project' GROUP BY p.work_item_id, p.service_hours
