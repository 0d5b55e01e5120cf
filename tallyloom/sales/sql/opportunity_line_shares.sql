-- uses: reportable_lines latest_closed_case
WITH weighted AS (
    SELECT *, count(*) OVER (PARTITION BY opportunity_id) AS in_deal,
        nullif(count(account_id) OVER (PARTITION BY account_id), 0) AS in_account,
        nullif(count(account_short_name) OVER (PARTITION BY account_short_name), 0) AS in_name
    FROM reportable_lines LEFT JOIN latest_closed_case USING (account_id)
)
SELECT line_item_id, opportunity_id,
    nullif(cancellation_arr, 0)::DOUBLE / in_account AS cancellation_arr_amortized,
    nullif(account_beds, 0) / in_name AS account_beds_amortized,
    nullif(account_total_arr, 0)::DOUBLE / in_name AS account_total_arr_amortized,
    nullif(current_arr, 0)::DOUBLE / in_deal AS current_arr_amortized,
    nullif(full_ramp_value, 0)::DOUBLE / in_deal AS full_ramp_value_amortized,
    nullif(quote_beds, 0) / in_deal AS quote_beds_amortized,
    nullif(total_amount, 0)::DOUBLE / in_deal AS total_amount_amortized,
    coalesce(total_revenues, 0)::DOUBLE / in_deal AS total_revenues_amortized,
    nullif(total_service_hours, 0) / in_deal AS total_service_hours_amortized,
    coalesce(total_services_net, 0)::DOUBLE / in_deal AS total_services_net_amortized,
    rank() OVER (PARTITION BY account_short_name ORDER BY line_item_id) AS account_row_number,
    in_deal AS opportunity_row_count,
    rank() OVER (PARTITION BY opportunity_id ORDER BY line_item_id) AS opportunity_row_number
FROM weighted
