-- uses: arr_movements
WITH taken AS (FROM arr_movements WHERE account_id IS NOT NULL), bases AS (
    SELECT account_id, (plan_month + INTERVAL 1 YEAR)::DATE AS due,
        sum(amount)::DECIMAL(28, 2) AS prior_year_arr
    FROM taken WHERE step = 'ending' GROUP BY ALL
)
SELECT b.account_id, due AS plan_month, prior_year_arr,
    sum(if(step = 'ending' AND t.plan_month = due, amount, 0))::DECIMAL(28, 2) AS ending_arr,
    sum(if(step = 'churn', amount, 0))::DECIMAL(28, 2) AS churn_12m,
    sum(if(step IN ('churn', 'expansion'), amount, 0))::DECIMAL(28, 2) AS upsell_churn_12m,
    (prior_year_arr + upsell_churn_12m)::DOUBLE / nullif(prior_year_arr, 0) AS nrr,
    (prior_year_arr + churn_12m)::DOUBLE / nullif(prior_year_arr, 0) AS grr
FROM bases b LEFT JOIN taken t
    ON t.account_id = b.account_id AND date_diff('month', t.plan_month, due) BETWEEN 0 AND 11
WHERE due <= (SELECT max(plan_month) FROM taken)
GROUP BY b.account_id, due, prior_year_arr
