-- uses: reportable_lines
SELECT line_item_id, opportunity_id,
    CASE
        WHEN (total_revenues <> 0 AND product_family <> 'Service') IS NOT TRUE THEN 'Other'
        WHEN order_type = 'Cross-Sell - Cloud Migration' THEN 'Cloud Migrations (Upsell)'
        WHEN order_type = 'Cross-Sell - Conversion' THEN 'M&A'
        WHEN record_type_name IS NULL
            OR record_type_name IN ('Revenues via Partnerships', 'PMC Listing') THEN 'Other'
        WHEN order_type = 'New'
            THEN if(record_type_name = 'Partnership Opportunity', 'Other', 'New Logo')
        WHEN order_type NOT IN ('Services Only', 'Renewal', 'Downsell - Beds/Modules', 'Off Campus')
            THEN 'Upsell/Cross-Sell'
        ELSE 'Other'
    END AS market_category
FROM reportable_lines
