-- uses: income_statement_with_budget
WITH totals AS (
    SELECT entity, account_group, post_month, sum(amount)::DECIMAL(28, 2) AS amount,
        sum(budget_amount) AS budget_amount
    FROM income_statement_with_budget GROUP BY ALL
), history AS (
    SELECT t.*, e.amount AS earlier, date_diff('month', e.post_month, t.post_month) AS back
    FROM totals t JOIN totals e
        ON e.entity IS NOT DISTINCT FROM t.entity AND e.account_group = t.account_group
), choices AS (
    SELECT entity, account_group, post_month, amount, budget_amount::DOUBLE AS "Budget",
        avg(earlier) FILTER (back = 1) AS "Monthly",
        avg(earlier) FILTER (back = 3) AS "Quarterly",
        avg(earlier) FILTER (back = 12) AS "Annual",
        avg(earlier) FILTER (back BETWEEN 1 AND 3) AS "Trailing 3-Month Average"
    FROM history GROUP BY ALL
)
SELECT entity, account_group, post_month, compare_to, amount, compare_amount,
    amount - compare_amount AS difference
FROM choices UNPIVOT INCLUDE NULLS (compare_amount FOR compare_to IN (
    "Budget", "Monthly", "Quarterly", "Annual", "Trailing 3-Month Average"
))
