-- uses: taken_entries
WITH months AS (
    SELECT first_day::DATE AS first_day, last_day(first_day) AS month_end,
        (first_day - INTERVAL 2 MONTH)::DATE AS quarter_start
    FROM generate_series(DATE '2023-07-01', DATE '2026-05-01', INTERVAL 1 MONTH) AS m (first_day)
), seen AS (
    SELECT *, if(entry_date BETWEEN first_day AND month_end, amount, 0) AS in_month,
        CASE WHEN entry_type IN ('Invoice', 'Credit Note') THEN 'billing'
            WHEN entry_type IN ('Receipt', 'Returned Payment', 'Refund') THEN 'cash' END AS kind
    FROM taken_entries, months WHERE coalesce(entry_date < DATE '2026-06-01', true)
)
SELECT entity, month_end,
    sum(if(entry_date >= first_day, 0, amount))::DECIMAL(28, 2) AS opening_balance,
    sum(if(kind = 'billing', in_month, 0))::DECIMAL(28, 2) AS billed,
    sum(if(kind = 'cash', -in_month, 0))::DECIMAL(28, 2) AS collected,
    sum(if(kind IS NULL, in_month, 0))::DECIMAL(28, 2) AS adjustments,
    (opening_balance + billed - collected + adjustments)::DECIMAL(28, 2) AS closing_balance,
    closing_balance::DOUBLE * (month_end - quarter_start + 1) / nullif(greatest(0, sum(amount)
        FILTER (kind = 'billing' AND entry_date BETWEEN quarter_start AND month_end)), 0)::DOUBLE
        AS days_sales_outstanding
FROM seen GROUP BY entity, month_end, quarter_start
