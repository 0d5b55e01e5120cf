-- uses: bookings_base
WITH flagged AS (
    SELECT *, order_type <> 'Downsell - Beds/Modules' AS grows,
        record_type_name IN ('Community Relations', 'New Business') AS direct,
        direct AND grows AND order_type NOT IN ('Off Campus', 'Renewal') AS is_software,
        record_type_name = 'PMC Listing' AND grows AND order_type <> 'Renewal' AS is_listing,
        record_type_name = 'Community Relations' AND grows
            AND order_type NOT IN ('Debooking', 'Cross-Sell - Conversion') AS is_expansion
    FROM bookings_base
)
SELECT date_trunc('month', close_date)::DATE AS plan_month,
    sum(total_software_net) FILTER (is_software) AS software,
    sum(coalesce(total_revenues, 0) - coalesce(total_services_net, 0)) FILTER (is_listing) AS pmc,
    sum(total_amount - current_arr)
        FILTER (record_type_name = 'Renewal' AND total_amount > current_arr) AS renewal,
    (sum(total_price_net) FILTER (
        is_expansion AND solution_family = 'Conference and Events'
    ))::DOUBLE AS conference,
    (sum(total_price_net) FILTER (
        is_expansion AND solution_family = 'ResLife' AND product_solution IN (
            'Community Management Solution', 'Conduct Solution', 'Employment Solution')
    ))::DOUBLE AS resident_life,
    nullif(count(DISTINCT opportunity_id)
        FILTER (direct AND order_type = 'Off Campus' AND total_price_net >= -1), 0) AS new_logos,
    avg(subscription_term) FILTER (is_listing) AS contract_duration
FROM flagged GROUP BY plan_month HAVING bool_or(is_software)
