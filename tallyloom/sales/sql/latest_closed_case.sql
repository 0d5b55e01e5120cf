SELECT DISTINCT ON (account_id)
    account_id, case_number, closed_type, case_type, contract_end_date, cancellation_arr
FROM account_cases
WHERE account_id IS NOT NULL AND closed_type <> 'Closed - Retained'
    AND (closed_type = 'Closed' OR starts_with(closed_type, 'Closed - '))
ORDER BY account_id, case_number DESC
