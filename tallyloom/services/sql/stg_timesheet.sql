-- uses: kept_entries timesheet_valued
WITH users AS (FROM service_directory WHERE entry_kind = 'User'), described AS (
    SELECT k.timesheet_id, k.work_item_id, k.project_id, customer_id, link_entity_id, project.sysid,
        project.created_on::DATE AS project_created_date,
        project.start_at::DATE AS project_start_date, project.due_at::DATE AS project_due_date,
        project.item_name AS label_project_name,
        replace(project.project_type_id, '/ProjectType/', '') AS label_project_type,
        replace(project.project_size_id, '/ProjectSize/', '') AS label_project_size,
        replace(project.state_id, '/State/', '') AS label_project_state,
        parent.item_name AS label_parent_project_name,
        replace(project.track_status_id, '/TrackStatus/', '') AS label_project_track_status,
        item.created_on::DATE AS work_item_created_date, item.item_name AS label_work_item_name,
        replace(coalesce(item.conversion_type_id, project.conversion_type_id),
            '/C_WorkItemConversionType/', '') AS label_implementation_type,
        replace(item.phase_id, '/Phase/', '') AS label_work_item_phase,
        replace(item.track_status_id, '/TrackStatus/', '') AS label_work_item_track_status,
        replace(item.utilization_category_id, '/C_WorkItemUtilizationCategory/', '')
            AS label_utilization_category,
        replace(item.resource_utilization_category_id, '/ResourceUtilizationCategory/', '')
            AS label_resource_utilization_category,
        item.billable AS label_billable,
        manager.display_name AS label_project_manager_name,
        manager.display_name AS label_work_item_manager_name,
        reporter.display_name AS label_reported_by_name,
        creator.display_name AS label_created_by_name,
        approver.display_name AS label_approved_by_name,
        coalesce(replace(creator.region_id, '/Region/', ''), 'z-No Data') AS user_region,
        client.display_name AS label_customer_name,
        replace(client.state_id, '/State/', '') AS label_customer_state,
        holder.display_name AS label_customer_owner_name,
        replace(client.account_status_id, '/AccountStatus/', '') AS label_customer_account_status,
        replace(client.tier_id, '/Tier/', '') AS label_customer_tier,
        replace(client.region_id, '/Region/', '') AS label_customer_region,
        client.go_live_date AS customer_go_live_date,
        entry.external_id, entry.created_on, entry.duration_unit, entry.duration_value,
        entry.regular_hours, entry.charged, entry.comment_text,
        v.* EXCLUDE (timesheet_id, work_item_id, project_id),
        project.hourly_rate_currency, project.services_net_currency
    FROM kept_entries k
    JOIN timesheet_valued v
        ON v.timesheet_id = k.timesheet_id AND v.work_item_id IS NOT DISTINCT FROM k.work_item_id
    LEFT JOIN (FROM work_items WHERE item_kind = 'Project') parent
        ON parent.work_item_id = project.parent_project_id
    LEFT JOIN users manager ON manager.entry_id = item.manager_id
    LEFT JOIN users reporter ON reporter.entry_id = entry.reported_by_id
    LEFT JOIN users creator ON creator.entry_id = entry.created_by_id
    LEFT JOIN users approver ON approver.entry_id = entry.approved_by_id
    LEFT JOIN users holder ON holder.entry_id = client.owner_id
)
SELECT COLUMNS(lambda name: name NOT LIKE 'label%'),
    coalesce(COLUMNS('^label_(.*)$'), 'z - No Data') AS "\1"
FROM described
