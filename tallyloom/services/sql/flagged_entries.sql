-- The staged entries with their text flags read as booleans.
-- uses: stg_timesheet
SELECT *, list_contains(
    ['true', 't', 'yes', 'y', '1'],
    lower(trim(coalesce(COLUMNS('^(regular_hours|billable|charged)$'), ''), ' '))
) AS "is_\1"
FROM stg_timesheet
