SELECT date_trunc('month', close_date)::DATE AS plan_month, solution_family, count(*) AS lines,
    count(DISTINCT opportunity_id) AS opportunities,
    coalesce(sum(total_price_net), 0)::DECIMAL(28, 2) AS net_bookings
FROM opportunities JOIN opportunity_lines USING (opportunity_id)
WHERE stage = 'Closed Won' AND close_date >= DATE '2025-07-01' GROUP BY ALL
