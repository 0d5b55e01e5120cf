WITH posted AS (
    SELECT string_split(account_label, ' ')[1] AS account_number,
        coalesce(department_leaf, '- No Department -') AS department, account_type,
        count(*) AS lines, sum(amount)::DECIMAL(28, 2) AS amount
    FROM ledger_lines GROUP BY ALL
)
SELECT p.account_number, p.department, p.account_type, count(m.department) AS matches, lines, amount
FROM posted p LEFT JOIN account_map m
    ON trim(m.account_number, ' ') = p.account_number AND m.department = p.department
    AND m.account_type = p.account_type
GROUP BY ALL HAVING matches <> 1
