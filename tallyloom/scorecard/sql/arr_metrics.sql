WITH dated AS (
    SELECT *, date_trunc('month', period_date)::DATE AS plan_month,
        arr_type = 'Ending ARR' AS ending,
        product_group = 'Housing' AND product_type = 'Software' AS core
    FROM plan_figures WHERE sheet IN ('arr_actual', 'arr_target') AND period_date IS NOT NULL
), tagged AS (
    SELECT sheet, plan_month, amount, unnest([
        if(ending, 'ARR', NULL),
        if(ending AND product_group <> 'Off Campus', 'On-Campus ARR', NULL),
        if(ending AND product_group = 'Off Campus', 'Off-Campus ARR', NULL),
        if(ending AND core, 'Software ARR', NULL),
        if(core AND arr_type IN ('Downsell', 'Lost'), 'T12 Churn', NULL),
        if(core AND arr_type NOT IN ('Beginning ARR', 'Ending ARR', 'New Logo'),
            'T12 Upsell/Churn', NULL)
    ]) AS metric
    FROM dated
), summed AS (
    SELECT sheet, plan_month, metric, if(
        metric LIKE 'T12%',
        sum(sum(amount)) OVER (PARTITION BY sheet, metric ORDER BY plan_month ROWS 11 PRECEDING),
        sum(amount)
    ) AS total
    FROM tagged WHERE metric IS NOT NULL GROUP BY sheet, plan_month, metric
), retained AS (
    SELECT s.sheet, s.plan_month, p.total::DOUBLE AS base,
        max(s.total) FILTER (s.metric = 'T12 Upsell/Churn') AS net_change,
        max(s.total) FILTER (s.metric = 'T12 Churn') AS churn
    FROM summed s JOIN summed p ON p.sheet = s.sheet AND p.metric = 'Software ARR'
        AND p.plan_month + INTERVAL 1 YEAR = s.plan_month
    GROUP BY ALL HAVING bool_or(s.metric = 'Software ARR')
)
SELECT sheet, plan_month, metric, total::DOUBLE AS metric_value FROM summed
UNION ALL
SELECT sheet, plan_month, unnest(['Prior Year Software ARR', 'NRR', 'GRR']),
    unnest([base, 1 + net_change / nullif(base, 0), 1 + churn / nullif(base, 0)])
FROM retained
