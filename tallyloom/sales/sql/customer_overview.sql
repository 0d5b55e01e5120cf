-- uses: latest_closed_case counterparty_statement customer_risk_scores
WITH accounts AS (
    SELECT account_id, min(account_name) AS account_name,
        (sum(total_amount) FILTER (stage = 'Closed Won'))::DECIMAL(28, 2) AS won_amount,
        nullif(lower(trim(min(account_name), ' ')), '') AS name_key
    FROM opportunities WHERE account_id IS NOT NULL AND account_is_test = 'false' GROUP BY ALL
), recurring AS (
    SELECT account_id, sum(amount)::DECIMAL(28, 2) AS ending_arr FROM plan_figures
    WHERE sheet = 'arr_actual' AND arr_type = 'Ending ARR'
        AND last_day(period_date) = DATE '2026-05-31'
    GROUP BY ALL
), ledger AS (
    SELECT lower(trim(party_name, ' ')) AS name_key, sum(amount)::DECIMAL(28, 2) AS ledger_revenue
    FROM counterparty_statement WHERE account_group = 'Revenue' GROUP BY ALL
), services AS (
    SELECT lower(trim(customer_name, ' ')) AS name_key, sum(total_hours) AS service_hours,
        sum(unbilled_value) AS unbilled_value
    FROM customer_risk_scores WHERE customer_name <> 'z - No Data' GROUP BY ALL
)
SELECT account_id, account_name, won_amount, ending_arr, contract_end_date, ledger_revenue,
    service_hours, unbilled_value
FROM accounts LEFT JOIN recurring USING (account_id) LEFT JOIN latest_closed_case USING (account_id)
LEFT JOIN ledger USING (name_key) LEFT JOIN services USING (name_key)
