-- uses: open_positions_by_month funnel_applications
WITH metrics AS (
    SELECT p.department, month_end, still_open, count(application_id) AS applications,
        avg(has_offer::INT) AS offer_rate,
        avg(has_accepted::INT) FILTER (has_offer) AS acceptance_rate,
        avg(days_to_accept) AS mean_days_to_accept, mean_age_days
    FROM open_positions_by_month p LEFT JOIN funnel_applications a
        ON a.department = p.department AND last_day(applied_at) = month_end
    GROUP BY ALL
), scores AS (
    SELECT department, month_end, metric,
        if(metric LIKE 'mean%', -1, 1) * (figure - avg(figure) OVER history)
            / nullif(stddev_samp(figure) OVER history, 0) AS score
    FROM metrics UNPIVOT (figure FOR metric IN (
        applications, offer_rate, acceptance_rate, mean_days_to_accept, mean_age_days
    ))
    WINDOW history AS (PARTITION BY department, metric)
)
SELECT metrics.*, max(score) FILTER (metric = 'applications') AS applications_score,
    max(score) FILTER (metric = 'offer_rate') AS offer_rate_score,
    max(score) FILTER (metric = 'acceptance_rate') AS acceptance_rate_score,
    max(score) FILTER (metric = 'mean_days_to_accept') AS mean_days_to_accept_score,
    max(score) FILTER (metric = 'mean_age_days') AS mean_age_days_score,
    count(score)::INT AS scored_metrics, avg(score) AS composite_score
FROM metrics JOIN scores USING (department, month_end) GROUP BY ALL
