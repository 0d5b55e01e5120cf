-- uses: flagged_entries
WITH monthly AS (
    SELECT reported_by_name, date_trunc('month', created_on)::DATE AS work_month,
        count(DISTINCT project_id) AS projects, coalesce(sum(duration_value), 0) AS total_hours,
        coalesce(sum(duration_value) FILTER (is_billable), 0) AS billable_hours,
        coalesce(sum(price_value - cost_value), 0) AS margin,
        if(total_hours > 0, billable_hours / total_hours, NULL) AS utilization
    FROM flagged_entries WHERE created_on IS NOT NULL AND reported_by_name <> 'z - No Data'
    GROUP BY reported_by_name, work_month
)
SELECT *, (
    SELECT avg(e.utilization) FROM monthly e WHERE e.reported_by_name = m.reported_by_name
        AND date_diff('month', e.work_month, m.work_month) BETWEEN 1 AND 3
) AS trailing_3_utilization
FROM monthly m
