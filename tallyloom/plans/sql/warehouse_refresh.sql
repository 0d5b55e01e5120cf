-- uses: income_statement_actuals income_statement_dense budget_long budget_with_accounts
-- uses: bookings_actuals arr_operational_actuals plan_targets plan_scorecard
-- uses: opportunities_with_products recruiting_applications stg_timesheet dim_currency
-- uses: dim_customer dim_project dim_user dim_work_item fact_timesheet fact_work_item
-- uses: fact_project_totals timesheet_star project_totals project_risk_scores
-- uses: customer_risk_scores
SELECT 'income_statement_actuals' AS dataset, count(*) AS row_count FROM income_statement_actuals
UNION ALL SELECT 'income_statement_dense', count(*) FROM income_statement_dense
UNION ALL SELECT 'budget_long', count(*) FROM budget_long
UNION ALL SELECT 'budget_with_accounts', count(*) FROM budget_with_accounts
UNION ALL SELECT 'bookings_actuals', count(*) FROM bookings_actuals
UNION ALL SELECT 'arr_operational_actuals', count(*) FROM arr_operational_actuals
UNION ALL SELECT 'plan_targets', count(*) FROM plan_targets
UNION ALL SELECT 'plan_scorecard', count(*) FROM plan_scorecard
UNION ALL SELECT 'opportunities_with_products', count(*) FROM opportunities_with_products
UNION ALL SELECT 'recruiting_applications', count(*) FROM recruiting_applications
UNION ALL SELECT 'stg_timesheet', count(*) FROM stg_timesheet
UNION ALL SELECT 'dim_currency', count(*) FROM dim_currency
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_project', count(*) FROM dim_project
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_work_item', count(*) FROM dim_work_item
UNION ALL SELECT 'fact_timesheet', count(*) FROM fact_timesheet
UNION ALL SELECT 'fact_work_item', count(*) FROM fact_work_item
UNION ALL SELECT 'fact_project_totals', count(*) FROM fact_project_totals
UNION ALL SELECT 'timesheet_star', count(*) FROM timesheet_star
UNION ALL SELECT 'project_totals', count(*) FROM project_totals
UNION ALL SELECT 'project_risk_scores', count(*) FROM project_risk_scores
UNION ALL SELECT 'customer_risk_scores', count(*) FROM customer_risk_scores
