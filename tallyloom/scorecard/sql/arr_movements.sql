-- The dated and typed rows of the actual ARR sheet, each assigned to a step of the bridge.
SELECT account_id, product_group, product_type,
    date_trunc('month', period_date)::DATE AS plan_month, coalesce(amount, 0) AS amount,
    CASE arr_type WHEN 'Beginning ARR' THEN 'beginning' WHEN 'New Logo' THEN 'new'
        WHEN 'Downsell' THEN 'churn' WHEN 'Lost' THEN 'churn' WHEN 'Ending ARR' THEN 'ending'
        ELSE 'expansion' END AS step
FROM plan_figures WHERE sheet = 'arr_actual' AND period_date IS NOT NULL AND arr_type IS NOT NULL
