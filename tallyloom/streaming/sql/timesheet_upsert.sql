SELECT DISTINCT ON (timesheet_id) * FROM timesheets ORDER BY timesheet_id, loaded_at DESC
