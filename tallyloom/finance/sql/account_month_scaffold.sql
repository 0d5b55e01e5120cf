SELECT last_day(unnest(range(DATE '2019-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE)
        AS post_month,
    account_type, account_number, account_name, department, functional_line, account_rollup
FROM account_map
