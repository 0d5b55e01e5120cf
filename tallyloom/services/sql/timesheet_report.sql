-- uses: stg_timesheet
SELECT * EXCLUDE (project_created_date, project_start_date, project_due_date, project_track_status,
    work_item_created_date, service_hours_amortized, actual_cost_amortized)
FROM stg_timesheet
