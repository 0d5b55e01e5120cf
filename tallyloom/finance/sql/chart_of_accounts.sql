-- The account map with its hierarchy levels.
SELECT *,
    coalesce(functional_line, 'Blank') AS subgroup,
    CASE
        WHEN contains(lower(subgroup), 'revenue') THEN 'Revenue'
        WHEN lower(subgroup) = 'cost of sales' THEN 'Cost of Sales'
        WHEN lower(subgroup) IN ('general & administrative expense', 'marketing expense',
            'sales expense', 'research & development expense') THEN 'Operating Expenses'
        ELSE subgroup
    END AS account_group
FROM account_map
