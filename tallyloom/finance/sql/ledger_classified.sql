-- uses: ledger_postings
SELECT * EXCLUDE (loaded_at) FROM ledger_postings
