-- uses: kept_entries
WITH best AS (
    SELECT currency_symbol, max(conversion_rate) AS rate FROM service_directory
    WHERE entry_kind = 'Rate' AND currency_symbol IS NOT NULL GROUP BY ALL
)
SELECT timesheet_id, work_item_id, project_id,
    entry.billing_rate_value * rates[entry.billing_rate_currency] AS billing_rate_value,
    entry.cost_value * rates[entry.billing_rate_currency] AS cost_value,
    entry.price_value * rates[entry.billing_rate_currency] AS price_value,
    item.actual_cost_value * rates[item.actual_cost_currency] AS work_item_actual_cost,
    project.remaining_hours / project_rows AS remaining_hours_amortized,
    project.services_net_value * rates[project.services_net_currency] / project_rows
        AS revenue_amortized,
    project.hourly_rate_value * rates[project.hourly_rate_currency] / project_rows
        AS hourly_rate_amortized,
    project.service_hours / project_rows AS service_hours_amortized,
    project.actual_cost_value * rates[project.services_net_currency] / project_rows
        AS actual_cost_amortized
FROM (
    SELECT *, (SELECT map_from_entries(list((currency_symbol, rate))) FROM best) AS rates
    FROM kept_entries
)
