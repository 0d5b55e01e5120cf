-- uses: flagged_entries
SELECT customer_id,
    CASE WHEN age > 90 THEN 'over 90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        WHEN age IS NOT NULL THEN '0-30' ELSE 'undated' END AS age_band,
    customer_name, count(*) AS entries, coalesce(sum(duration_value), 0) AS unbilled_hours,
    coalesce(sum(price_value), 0) AS unbilled_value
FROM (SELECT *, DATE '2026-06-15' - created_on::DATE AS age FROM flagged_entries)
WHERE NOT is_charged GROUP BY ALL
