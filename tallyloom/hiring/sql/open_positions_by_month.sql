-- uses: real_openings closed_months
WITH observed AS (
    SELECT department, opened_at::DATE AS since, closed_at::DATE AS until,
        unnest((SELECT list(post_month) FROM closed_months)) AS month_end
    FROM real_openings WHERE opened_at <= coalesce(closed_at, opened_at)
), flagged AS (
    SELECT *, since <= month_end AND (until IS NULL OR until > month_end) AS is_open FROM observed
)
SELECT department, month_end, count(*) FILTER (last_day(since) = month_end) AS opened,
    count(*) FILTER (last_day(until) = month_end) AS closed,
    count(*) FILTER (is_open) AS still_open,
    avg(month_end - since) FILTER (is_open) AS mean_age_days
FROM flagged GROUP BY ALL
