-- uses: closed_postings closed_months
WITH postings AS (
    SELECT entity, account_group, department, account_number, post_month, signed_amount
    FROM closed_postings
), zeros AS (
    SELECT *, unnest((SELECT list(post_month) FROM closed_months)), 0
    FROM (SELECT DISTINCT entity, account_group, department, account_number FROM postings)
), filled AS (
    SELECT * EXCLUDE (signed_amount), sum(signed_amount)::DECIMAL(28, 2) AS amount
    FROM (FROM postings UNION ALL FROM zeros)
    WHERE post_month IN (FROM closed_months) GROUP BY ALL
)
SELECT *, lag(amount) OVER series AS prior_month_amount,
    avg(amount) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_3_avg,
    lag(amount, 12) OVER series AS prior_year_amount
FROM filled
WINDOW series AS (
    PARTITION BY entity, account_group, department, account_number ORDER BY post_month
)
