-- uses: taken_entries cash_application
WITH applied AS (
    SELECT bill_id AS entry_id, sum(applied_amount) AS settled,
        sum(applied_amount) FILTER (entry_type = 'Receipt') AS cash
    FROM cash_application JOIN taken_entries ON credit_id = entry_id GROUP BY bill_id
), billings AS (
    SELECT opportunity_id, sum(amount) AS billed, sum(cash) AS collected,
        sum(greatest(amount, 0) - coalesce(settled, 0)) AS unpaid
    FROM taken_entries LEFT JOIN applied USING (entry_id)
    WHERE entry_type IN ('Invoice', 'Credit Note') AND opportunity_id IS NOT NULL
    GROUP BY opportunity_id
), deals AS (
    SELECT opportunity_id, account_id, total_amount,
        coalesce(stage = 'Closed Won' AND close_date <= DATE '2026-06-15', false) AS won
    FROM opportunities
)
SELECT opportunity_id, account_id,
    coalesce(if(won, total_amount, 0), 0)::DECIMAL(28, 2) AS booked_amount,
    coalesce(billed, 0)::DECIMAL(28, 2) AS billed_amount,
    (booked_amount - billed_amount)::DECIMAL(28, 2) AS unbilled_amount,
    coalesce(collected, 0)::DECIMAL(28, 2) AS collected_amount,
    coalesce(unpaid, 0)::DECIMAL(28, 2) AS open_amount,
    CASE WHEN won IS NULL THEN 'unknown_deal' WHEN NOT won THEN 'not_won'
        WHEN unbilled_amount = 0 THEN 'matched' WHEN billed IS NULL THEN 'never_billed'
        WHEN unbilled_amount > 0 THEN 'underbilled' ELSE 'overbilled' END AS status
FROM deals FULL JOIN billings USING (opportunity_id) WHERE won OR billed IS NOT NULL
