-- uses: taken_entries cash_application
WITH items AS (
    SELECT account_id, entity, DATE '2026-06-15' - due AS overdue, 0 AS spare, amount - (
        SELECT coalesce(sum(applied_amount), 0) FROM cash_application WHERE bill_id = entry_id
    ) AS unpaid
    FROM taken_entries WHERE amount > 0
    UNION ALL
    SELECT account_id, entity, NULL, applied_amount, 0 FROM cash_application WHERE bill_id IS NULL
)
SELECT account_id, entity, count(*) FILTER (unpaid > 0) AS open_bills,
    sum(unpaid)::DECIMAL(28, 2) AS open_amount,
    sum(if(overdue <= 0, unpaid, 0))::DECIMAL(28, 2) AS not_due,
    sum(if(overdue BETWEEN 1 AND 30, unpaid, 0))::DECIMAL(28, 2) AS overdue_1_30,
    sum(if(overdue BETWEEN 31 AND 60, unpaid, 0))::DECIMAL(28, 2) AS overdue_31_60,
    sum(if(overdue BETWEEN 61 AND 90, unpaid, 0))::DECIMAL(28, 2) AS overdue_61_90,
    sum(if(overdue > 90, unpaid, 0))::DECIMAL(28, 2) AS overdue_over_90,
    sum(if(overdue IS NULL, unpaid, 0))::DECIMAL(28, 2) AS undated,
    sum(spare)::DECIMAL(28, 2) AS unapplied_credit
FROM items WHERE unpaid > 0 OR spare > 0 GROUP BY account_id, entity
