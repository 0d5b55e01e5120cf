-- uses: ledger_postings
SELECT * FROM ledger_postings WHERE raw_month < DATE '2026-06-01'
