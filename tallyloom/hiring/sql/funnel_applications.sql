-- Each application to a real job once, with the outcome of its latest offer.
-- uses: real_openings latest_offer
SELECT DISTINCT application_id, candidate_id, department, source_name, application_status,
    applied_at, o.application_id IS NOT NULL AS has_offer,
    offer_status IS NOT DISTINCT FROM 'accepted' AS has_accepted,
    if(has_accepted, offer_resolved_at::DATE - applied_at::DATE, NULL) AS days_to_accept
FROM applications JOIN real_openings USING (job_id) LEFT JOIN latest_offer o USING (application_id)
