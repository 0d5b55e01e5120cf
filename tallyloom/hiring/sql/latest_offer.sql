WITH listed AS (
    SELECT application_id, unnest(offers) AS offer, generate_subscripts(offers, 1) AS place
    FROM applications
)
SELECT DISTINCT ON (application_id) application_id, offer.offer_id, offer.version AS offer_version,
    offer.status AS offer_status, offer.created_at AS offer_created_at,
    offer.updated_at AS offer_updated_at, offer.sent_at AS offer_sent_at,
    offer.resolved_at AS offer_resolved_at, offer.starts_at AS offer_starts_at
FROM listed WHERE offer IS NOT NULL
ORDER BY application_id, offer.version DESC NULLS LAST, offer.offer_id DESC NULLS LAST, place
