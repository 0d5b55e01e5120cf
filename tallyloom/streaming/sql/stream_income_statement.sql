-- uses: ledger_postings
SELECT entity, account_group, department, account_number, post_month, count(*) AS lines,
    coalesce(sum(signed_amount), 0)::DECIMAL(28, 2) AS amount
FROM ledger_postings WHERE post_month IS NOT NULL GROUP BY ALL
