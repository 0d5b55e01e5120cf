-- uses: plan_scorecard
WITH raw AS (
    SELECT plan_month, metric, metric_group, actual_value, if(
        count(DISTINCT actual_value) OVER history > 1,
        (actual_value - avg(actual_value) OVER history) / stddev_samp(actual_value) OVER history,
        NULL
    ) AS z
    FROM plan_scorecard WHERE actual_value IS NOT NULL WINDOW history AS (PARTITION BY metric)
)
SELECT * EXCLUDE (z, mean), if(abs(z) < 1e-9, 0, z) AS z_score,
    if(abs(mean) < 1e-9, 0, mean) AS composite_score
FROM (SELECT *, avg(z) OVER (PARTITION BY metric_group, plan_month) AS mean FROM raw)
