-- The history after a first extract.
SELECT account_id, DATE '2026-06-15' AS valid_from, NULL::DATE AS valid_to, account_owner_name,
    account_health_score AS health_score, NULL::DOUBLE AS previous_score, 'first' AS trend
FROM opportunities WHERE account_is_test = 'false' AND account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, opportunity_id DESC) = 1
