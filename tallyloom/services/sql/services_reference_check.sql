WITH checks(table_name, column_name, kind) AS (VALUES
    ('timesheets', 'work_item_id', 'item'), ('timesheets', 'project_id', 'project'),
    ('timesheets', 'created_by_id', 'user'), ('timesheets', 'approved_by_id', 'user'),
    ('timesheets', 'reported_by_id', 'user'), ('timesheets', 'billing_rate_currency', 'currency'),
    ('work_items', 'project_id', 'project'), ('work_items', 'parent_project_id', 'project'),
    ('work_items', 'manager_id', 'user'), ('work_items', 'actual_cost_currency', 'currency'),
    ('work_items', 'services_net_currency', 'currency'),
    ('work_items', 'hourly_rate_currency', 'currency')
), known(kind, id) AS (
    SELECT 'item', work_item_id FROM work_items
    UNION SELECT 'project', work_item_id FROM work_items WHERE item_kind = 'Project'
    UNION SELECT 'user', entry_id FROM service_directory WHERE entry_kind = 'User'
    UNION SELECT 'currency', currency_symbol FROM service_directory
        WHERE entry_kind = 'Rate' AND conversion_rate IS NOT NULL
), cells AS (
    SELECT 'timesheets' AS source, * FROM (SELECT COLUMNS('_id$|_currency$') FROM timesheets)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'work_items', * FROM (SELECT COLUMNS('_id$|_currency$') FROM work_items)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(field) AS row_count, count(field) - count(cell) AS null_rows,
    count(cell) FILTER (id IS NULL) AS broken_rows,
    count(DISTINCT cell) FILTER (id IS NULL) AS broken_values
FROM checks LEFT JOIN cells ON source = table_name AND field = column_name
LEFT JOIN known ON known.kind = checks.kind AND id = cell
GROUP BY ALL
