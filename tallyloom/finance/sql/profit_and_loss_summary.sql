-- uses: income_statement_by_account
WITH scoped AS (
    SELECT false AS consolidated, * FROM income_statement_by_account
    UNION ALL SELECT true, * REPLACE (NULL AS entity) FROM income_statement_by_account
), monthly AS (
    SELECT consolidated, entity, post_month,
        sum(if(account_group = 'Revenue', amount, 0))::DECIMAL(28, 2) AS revenue,
        sum(if(account_group = 'Cost of Sales', amount, 0))::DECIMAL(28, 2) AS cost_of_sales,
        sum(if(account_group = 'Operating Expenses', amount, 0))::DECIMAL(28, 2)
            AS operating_expenses,
        (revenue + cost_of_sales)::DECIMAL(28, 2) AS gross_profit,
        (gross_profit + operating_expenses)::DECIMAL(28, 2) AS operating_result,
        sum(amount)::DECIMAL(28, 2) AS net_result
    FROM scoped GROUP BY consolidated, entity, post_month
)
SELECT *, gross_profit::DOUBLE / nullif(revenue, 0) AS gross_margin,
    (sum(net_result) OVER (
        PARTITION BY consolidated, entity, year(post_month + INTERVAL 6 MONTH) ORDER BY post_month
    ))::DECIMAL(28, 2) AS net_result_ytd
FROM monthly
