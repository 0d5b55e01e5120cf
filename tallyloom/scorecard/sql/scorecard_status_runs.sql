-- uses: plan_scorecard
SELECT s.metric, s.plan_month AS start_month, max(m.plan_month) AS end_month, s.color_status,
    count(*) AS months, s.prev_color_status AS previous_color,
    min(m.variance_pct) AS worst_variance_pct
FROM plan_scorecard s JOIN plan_scorecard m
    ON m.metric = s.metric AND date_diff('month', s.plan_month, m.plan_month) = m.streak_months - 1
GROUP BY ALL
