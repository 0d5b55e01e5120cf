-- uses: ledger_postings
SELECT fiscal_year,
    CASE
        WHEN raw_month IS NULL THEN 'undated'
        WHEN raw_month >= DATE '2026-06-01' THEN 'open_period'
        WHEN post_month NOT BETWEEN DATE '2023-07-31' AND DATE '2026-05-31' THEN 'outside_calendar'
        WHEN account_number IS NULL THEN 'unmapped'
        WHEN entity IS NULL OR account_name IS NULL THEN 'incomplete'
        ELSE 'reported'
    END AS outcome,
    count(*) AS lines, coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS amount
FROM ledger_postings GROUP BY ALL
