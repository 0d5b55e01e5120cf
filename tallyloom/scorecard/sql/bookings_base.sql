WITH deals AS (
    SELECT *, greatest(1, (
        SELECT count(*) FROM opportunity_lines l WHERE l.opportunity_id = o.opportunity_id
    )) AS parts
    FROM opportunities o WHERE stage = 'Closed Won' AND close_date >= DATE '2025-07-01'
)
SELECT opportunity_id, line_item_id, record_type_name, order_type, close_date, subscription_term,
    nullif(total_services_net, 0)::DOUBLE / parts AS total_services_net,
    nullif(total_revenues, 0)::DOUBLE / parts AS total_revenues,
    nullif(total_software_net, 0)::DOUBLE / parts AS total_software_net,
    nullif(total_amount, 0)::DOUBLE / parts AS total_amount,
    nullif(current_arr, 0)::DOUBLE / parts AS current_arr,
    total_price_net, product_family, product_name, solution_family, product_solution
FROM deals LEFT JOIN opportunity_lines USING (opportunity_id)
