-- uses: taken_entries cash_application
WITH settled AS (
    SELECT m.*, c.entry_type, if(c.entry_type = 'Receipt', applied_amount, 0) AS cash
    FROM cash_application AS m JOIN taken_entries AS c ON c.entry_id = m.credit_id
    WHERE bill_id IS NOT NULL
)
SELECT account_id, entity, sum(applied_amount)::DECIMAL(28, 2) AS settled_amount,
    sum(cash)::DECIMAL(28, 2) AS paid_amount,
    sum(if(days_late > 0, cash, 0))::DECIMAL(28, 2) AS paid_late_amount,
    sum(if(entry_type = 'Write-off', applied_amount, 0))::DECIMAL(28, 2) AS written_off_amount,
    sum(cash::DECIMAL(28, 2) * days_late)::DOUBLE
        / nullif(sum(cash) FILTER (days_late IS NOT NULL), 0)::DOUBLE AS mean_days_late,
    max(days_late) FILTER (cash > 0) AS most_days_late
FROM settled GROUP BY account_id, entity
