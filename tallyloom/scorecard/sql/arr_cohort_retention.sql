-- uses: arr_movements
WITH balances AS (
    SELECT account_id, plan_month, sum(amount) AS balance
    FROM arr_movements WHERE step = 'ending' AND account_id IS NOT NULL GROUP BY ALL
), members AS (
    SELECT account_id, min(plan_month) AS cohort_month, arg_min(balance, plan_month) AS opening
    FROM balances WHERE balance > 0 GROUP BY ALL
), followed AS (
    SELECT *, unnest(generate_series(
        cohort_month, (SELECT max(plan_month) FROM balances), INTERVAL 1 MONTH
    ))::DATE AS plan_month
    FROM members
)
SELECT cohort_month, plan_month, date_diff('month', cohort_month, plan_month)::INT AS months_since,
    count(*) AS cohort_accounts, sum(opening)::DECIMAL(28, 2) AS cohort_arr,
    count(*) FILTER (balance > 0) AS accounts,
    coalesce(sum(balance), 0)::DECIMAL(28, 2) AS ending_arr,
    accounts / cohort_accounts AS account_retention,
    ending_arr::DOUBLE / cohort_arr::DOUBLE AS net_retention
FROM followed LEFT JOIN balances USING (account_id, plan_month) GROUP BY cohort_month, plan_month
