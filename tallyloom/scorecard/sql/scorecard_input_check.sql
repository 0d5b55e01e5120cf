-- uses: bookings_actuals arr_operational_actuals plan_targets
WITH sides AS (
    SELECT *, true AS is_actual FROM (FROM bookings_actuals UNION ALL FROM arr_operational_actuals)
    UNION ALL BY NAME SELECT *, false AS is_actual FROM plan_targets
), counted AS (
    SELECT plan_month, metric, count(*) FILTER (is_actual) AS actual_rows,
        count(*) FILTER (NOT is_actual) AS target_rows,
        count(DISTINCT actual_value) AS actual_values, count(DISTINCT target_value) AS target_values
    FROM sides GROUP BY ALL
)
SELECT plan_month, metric,
    CASE
        WHEN plan_month IS NULL OR metric IS NULL THEN 'no_key'
        WHEN actual_values > 1 OR target_values > 1 THEN 'conflict'
        WHEN actual_rows > 1 OR target_rows > 1 THEN 'repeated'
        WHEN target_rows = 0 THEN 'no_target'
        WHEN actual_rows = 0 THEN 'no_actual'
    END AS problem,
    actual_rows, target_rows, actual_values, target_values
FROM counted WHERE problem IS NOT NULL
