-- uses: bookings_base
WITH deals AS (
    SELECT date_trunc('month', close_date)::DATE AS plan_month, opportunity_id,
        avg(subscription_term) AS term, sum(subscription_term) AS line_terms,
        count(subscription_term) AS lines
    FROM bookings_base
    WHERE record_type_name = 'PMC Listing'
        AND order_type NOT IN ('Downsell - Beds/Modules', 'Renewal')
    GROUP BY ALL
)
SELECT plan_month, count(*) AS opportunities, sum(term) AS total_term, avg(term) AS mean_term,
    sum(line_terms) / sum(lines) AS line_weighted_term
FROM deals GROUP BY ALL
