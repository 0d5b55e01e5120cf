-- uses: ledger_postings
WITH changes AS (
    SELECT entity, account_group, post_month,
        greatest(date_trunc('month', loaded_at)::DATE, raw_month + 1) AS report_month,
        count(*) AS lines, coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS change_amount
    FROM ledger_postings WHERE raw_month IS NOT NULL GROUP BY ALL
)
SELECT entity, account_group, post_month, report_month,
    (row_number() OVER history - 1)::INT AS revision, lines, change_amount,
    (sum(change_amount) OVER history)::DECIMAL(28, 2) AS reported_amount
FROM changes
WINDOW history AS (PARTITION BY entity, account_group, post_month ORDER BY report_month)
