-- uses: arr_movements
WITH monthly AS (
    SELECT product_group, product_type, plan_month,
        sum(if(step = 'beginning', amount, 0))::DECIMAL(28, 2) AS beginning_arr,
        sum(if(step = 'new', amount, 0))::DECIMAL(28, 2) AS new_logo,
        sum(if(step = 'expansion', amount, 0))::DECIMAL(28, 2) AS expansion,
        sum(if(step = 'churn', amount, 0))::DECIMAL(28, 2) AS churn,
        sum(if(step = 'ending', amount, 0))::DECIMAL(28, 2) AS ending_arr
    FROM arr_movements GROUP BY ALL
)
SELECT m.*,
    (m.ending_arr - m.beginning_arr - m.new_logo - m.expansion - m.churn)::DECIMAL(28, 2)
        AS unexplained,
    (m.beginning_arr - p.ending_arr)::DECIMAL(28, 2) AS carry_gap
FROM monthly m LEFT JOIN monthly p ON p.product_group IS NOT DISTINCT FROM m.product_group
    AND p.product_type IS NOT DISTINCT FROM m.product_type
    AND p.plan_month + INTERVAL 1 MONTH = m.plan_month
