-- uses: reportable_lines
-- Grows bundles one product at a time, keeping the deals that hold each.
WITH RECURSIVE sold AS (
    SELECT DISTINCT opportunity_id, product_id FROM reportable_lines
    WHERE stage = 'Closed Won' AND product_id IS NOT NULL
), size AS (
    SELECT count(DISTINCT opportunity_id) AS baskets FROM sold
), products AS (
    SELECT product_id, list(opportunity_id) AS buyers FROM sold GROUP BY product_id
), bundles AS (
    SELECT [product_id] AS items, buyers FROM products
    UNION ALL
    SELECT list_append(items, product_id), list_intersect(bundles.buyers, products.buyers) AS both_buy
    FROM bundles JOIN products ON product_id > items[-1], size
    WHERE len(both_buy) >= 5 AND 200 * len(both_buy) >= baskets
), rules AS (
    SELECT items, len(buyers) AS deals, unnest(items) AS added_product FROM bundles
)
SELECT array_to_string(base.items, ' + ') AS base_products, added_product,
    len(rules.items)::INT AS bundle_size, deals, len(base.buyers) AS base_deals,
    deals / base_deals AS confidence, confidence * baskets / len(products.buyers) AS lift
FROM rules JOIN bundles AS base ON base.items = [p FOR p IN rules.items IF p <> added_product]
JOIN products ON product_id = added_product, size
