-- Classified ledger lines with their load time.
-- uses: chart_of_accounts
SELECT l.line_id, l.export_year AS fiscal_year, last_day(l.post_date) AS raw_month,
    if(raw_month IS NULL, NULL, list_sort(
        [make_date(l.export_year - 1, 7, 31), raw_month, make_date(l.export_year, 6, 30)]
    )[2]) AS post_month,
    l.counterparty, l.subsidiary AS entity,
    coalesce(c.account_group, 'Blank') AS account_group,
    coalesce(c.subgroup, 'Blank') AS subgroup,
    coalesce(c.account_rollup, 'Blank') AS branch,
    coalesce(c.department, 'Blank') AS department,
    if(l.levels[2] <> '', l.levels[2], 'N/A') AS sub_department,
    if(l.levels[3] <> '', l.levels[3], 'N/A') AS sales_category,
    c.account_name, c.account_number,
    if(c.account_group = 'Revenue', l.amount, -l.amount) AS signed_amount,
    l.loaded_at
FROM (SELECT *, string_split(department_path, ' : ') AS levels FROM ledger_lines) l
LEFT JOIN chart_of_accounts c
    ON trim(c.account_number, ' ') = string_split(l.account_label, ' ')[1]
    AND c.department = coalesce(l.department_leaf, '- No Department -')
    AND c.account_type = l.account_type
