-- Settles bill by bill, oldest first.
WITH movements AS (
    SELECT DISTINCT line_id, subsidiary AS entity, counterparty, post_date, amount
    FROM ledger_lines
    WHERE counterparty LIKE 'CUST%' AND account_type IN ('Income', 'Other Income')
        AND coalesce(post_date <= DATE '2026-06-15', true) AND amount IS NOT NULL
), bills AS (
    SELECT *, DATE '2026-06-15' - post_date - 30 AS overdue,
        greatest(0, least(amount,
            sum(greatest(amount, 0)) OVER (account ORDER BY post_date NULLS LAST, line_id)
            + sum(least(amount, 0)) OVER account
        )) AS unpaid
    FROM movements WINDOW account AS (PARTITION BY entity, counterparty)
)
SELECT entity, counterparty, counterparty[11:] AS customer_name,
    sum(unpaid)::DECIMAL(28, 2) AS open_amount,
    sum(if(overdue <= 0, unpaid, 0))::DECIMAL(28, 2) AS not_due,
    sum(if(overdue BETWEEN 1 AND 30, unpaid, 0))::DECIMAL(28, 2) AS overdue_1_30,
    sum(if(overdue BETWEEN 31 AND 60, unpaid, 0))::DECIMAL(28, 2) AS overdue_31_60,
    sum(if(overdue BETWEEN 61 AND 90, unpaid, 0))::DECIMAL(28, 2) AS overdue_61_90,
    sum(if(overdue > 90, unpaid, 0))::DECIMAL(28, 2) AS overdue_over_90,
    sum(if(overdue IS NULL, unpaid, 0))::DECIMAL(28, 2) AS undated,
    greatest(-sum(amount), 0)::DECIMAL(28, 2) AS unapplied_credit
FROM bills GROUP BY entity, counterparty HAVING sum(amount) <> 0
