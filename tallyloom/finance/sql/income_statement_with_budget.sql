-- uses: income_statement_by_account budget_long chart_of_accounts
WITH planned AS (
    SELECT b.subsidiary AS entity, coalesce(c.account_group, 'Blank') AS account_group,
        coalesce(c.department, 'Blank') AS department, c.account_number,
        last_day(b.budget_month::DATE) AS post_month,
        sum(if(c.account_group = 'Revenue', b.amount, -b.amount))::DECIMAL(28, 2) AS budget_amount
    FROM budget_long b LEFT JOIN chart_of_accounts c
        ON trim(c.account_number, ' ') = trim(b.account_number, ' ')
        AND c.department = coalesce(b.department, '- No Department -')
        AND c.account_type = b.account_type
    GROUP BY ALL
), paired AS (
    SELECT coalesce(a.entity, p.entity) AS entity,
        coalesce(a.account_group, p.account_group) AS account_group,
        coalesce(a.department, p.department) AS department,
        coalesce(a.account_number, p.account_number) AS account_number,
        coalesce(a.post_month, p.post_month) AS post_month,
        coalesce(a.amount, 0) AS amount, p.budget_amount
    FROM income_statement_by_account a FULL JOIN planned p
        ON a.entity IS NOT DISTINCT FROM p.entity AND a.account_group = p.account_group
        AND a.department = p.department AND a.post_month = p.post_month
        AND a.account_number IS NOT DISTINCT FROM p.account_number
)
SELECT *, (amount - budget_amount)::DECIMAL(28, 2) AS variance_amount,
    variance_amount::DOUBLE / nullif(budget_amount, 0) AS variance_pct
FROM paired
