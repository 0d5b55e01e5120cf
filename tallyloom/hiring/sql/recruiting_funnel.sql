-- uses: funnel_applications
SELECT department, source_name, count(*) AS applications,
    count(DISTINCT candidate_id) AS candidates, count(*) FILTER (has_offer) AS offered,
    count(*) FILTER (has_accepted) AS accepted,
    count(*) FILTER (application_status = 'rejected') AS rejected,
    offered / count(*) AS offer_rate, accepted / nullif(offered, 0) AS acceptance_rate,
    avg(days_to_accept) AS mean_days_to_accept
FROM funnel_applications GROUP BY department, source_name
