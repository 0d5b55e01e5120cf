-- uses: taken_entries
WITH named AS (
    SELECT credit.entry_id AS credit_id, bill.entry_id AS bill_id, bill.account_id, bill.entity,
        'named' AS basis,
        least(-credit.amount, bill.amount + sum(credit.amount) OVER in_turn - credit.amount) AS paid,
        credit.entry_date - bill.due AS late
    FROM taken_entries AS credit JOIN taken_entries AS bill ON credit.applies_to_id = bill.entry_id
        AND credit.account_id IS NOT DISTINCT FROM bill.account_id
        AND credit.entity IS NOT DISTINCT FROM bill.entity
    WHERE credit.amount < 0 AND bill.amount > 0
    WINDOW in_turn AS (
        PARTITION BY bill.entry_id ORDER BY credit.entry_date NULLS LAST, credit.entry_id
    )
    QUALIFY paid > 0
), remainders AS (
    SELECT *, abs(amount)
        - (SELECT coalesce(sum(paid), 0) FROM named WHERE credit_id = entry_id)
        - (SELECT coalesce(sum(paid), 0) FROM named WHERE bill_id = entry_id) AS rest
    FROM taken_entries
), spans AS (
    SELECT *, sum(rest) OVER (
            PARTITION BY account_id, entity, amount > 0
            ORDER BY if(amount > 0, due, entry_date) NULLS LAST, entry_id
        ) AS through,
        sum(if(amount > 0, rest, 0)) OVER (PARTITION BY account_id, entity) AS owed
    FROM remainders WHERE rest > 0
), matches AS (
    SELECT * FROM named
    UNION ALL
    SELECT credit.entry_id, bill.entry_id, bill.account_id, bill.entity, 'oldest',
        least(credit.through, bill.through)
            - greatest(credit.through - credit.rest, bill.through - bill.rest),
        credit.entry_date - bill.due
    FROM spans AS credit JOIN spans AS bill ON credit.account_id IS NOT DISTINCT FROM bill.account_id
        AND credit.entity IS NOT DISTINCT FROM bill.entity
    WHERE credit.amount < 0 AND bill.amount > 0
    UNION ALL
    SELECT entry_id, NULL, account_id, entity, 'unapplied', least(rest, through - owed), NULL
    FROM spans WHERE amount < 0
)
SELECT * EXCLUDE (paid, late), paid::DECIMAL(18, 2) AS applied_amount, late::INT AS days_late
FROM matches WHERE paid > 0
