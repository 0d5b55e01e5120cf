-- uses: closed_postings
SELECT fiscal_year, entity, account_group,
    count(*) FILTER (raw_month < post_month) AS early_lines,
    count(*) FILTER (raw_month > post_month) AS late_lines,
    sum(if(raw_month < post_month, amount, 0))::DECIMAL(28, 2) AS early_amount,
    sum(if(raw_month > post_month, amount, 0))::DECIMAL(28, 2) AS late_amount,
    sum(if(raw_month = post_month, amount, 0))::DECIMAL(28, 2) AS in_year_amount,
    sum(amount)::DECIMAL(28, 2) AS clamped_amount
FROM (SELECT *, coalesce(signed_amount, 0) AS amount FROM closed_postings) GROUP BY ALL
