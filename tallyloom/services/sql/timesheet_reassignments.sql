-- uses: kept_entries
SELECT timesheet_id, count(*) AS staged_rows, sum(hours) AS staged_hours,
    last(hours ORDER BY loaded_at) AS latest_hours, staged_hours - latest_hours AS excess_hours
FROM (SELECT *, coalesce(entry.duration_value, 0) AS hours FROM kept_entries)
GROUP BY timesheet_id HAVING staged_rows > 1
