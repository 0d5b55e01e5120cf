-- uses: opportunities_with_products
WITH yearly AS (
    SELECT fiscal_year, market_category, product_name, count(*) AS lines,
        count(DISTINCT opportunity_id) AS opportunities, count(DISTINCT account_id) AS accounts,
        coalesce(sum(total_price_net), 0)::DECIMAL(28, 2) AS net_sales,
        sum(total_revenues_amortized) AS revenues
    FROM opportunities_with_products WHERE stage = 'Closed Won' GROUP BY ALL
)
SELECT y.*, p.net_sales AS prior_year_net_sales, (
    SELECT 1 + count(*) FROM yearly o
    WHERE o.fiscal_year = y.fiscal_year AND o.market_category = y.market_category
        AND o.net_sales > y.net_sales
)::INT AS sales_rank
FROM yearly y LEFT JOIN yearly p ON p.market_category = y.market_category
    AND p.product_name = y.product_name AND p.fiscal_year = y.fiscal_year - 1
