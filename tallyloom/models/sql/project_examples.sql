-- uses: project_risk_scores
SELECT r.project_id,
    if(state_id = '/State/Completed', total_hours > service_hours, NULL) AS overrun,
    CASE WHEN overrun IS NULL THEN 'open' WHEN start_at < DATE '2025-07-01' THEN 'train'
        ELSE 'test' END AS split
FROM project_risk_scores r JOIN work_items ON work_item_id = r.project_id
WHERE total_hours IS NOT NULL AND service_hours > 0
