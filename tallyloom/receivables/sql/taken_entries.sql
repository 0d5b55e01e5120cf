SELECT DISTINCT * RENAME (subsidiary AS entity),
    coalesce(due_date, entry_date + coalesce(terms_days, 0)) AS due
FROM receivable_entries
WHERE amount IS NOT NULL AND coalesce(entry_date <= DATE '2026-06-15', true)
