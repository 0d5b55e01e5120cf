WITH deals AS (
    SELECT opportunity_id, close_date, count(line_item_id) AS lines,
        count(line_item_id) FILTER (
            close_date IS NOT NULL AND opportunity_close_date IS DISTINCT FROM close_date
        ) AS stale_lines,
        total_amount, sum(total_price_net)::DECIMAL(28, 2) AS line_total
    FROM opportunities FULL JOIN opportunity_lines USING (opportunity_id) GROUP BY ALL
)
SELECT opportunity_id,
    CASE
        WHEN close_date IS NULL THEN 'no_header'
        WHEN lines = 0 THEN 'no_lines'
        WHEN stale_lines > 0 THEN 'stale_lines'
        WHEN coalesce(total_amount, 0) <> coalesce(line_total, 0) THEN 'amount_mismatch'
    END AS problem,
    lines, stale_lines, total_amount, line_total
FROM deals WHERE problem IS NOT NULL
