WITH rates AS (
    SELECT currency_symbol, max(conversion_rate) AS rate FROM service_directory
    WHERE entry_kind = 'Rate' GROUP BY ALL
)
SELECT work_item_id AS project_id, actual_cost_currency, services_net_currency,
    actual_cost_value * sold.rate AS reported_cost, actual_cost_value * own.rate AS corrected_cost,
    reported_cost - corrected_cost AS overstated_cost
FROM work_items
LEFT JOIN rates sold ON sold.currency_symbol = services_net_currency
LEFT JOIN rates own ON own.currency_symbol = actual_cost_currency
WHERE item_kind = 'Project' AND reported_cost IS DISTINCT FROM corrected_cost
