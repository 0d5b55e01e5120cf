WITH closed AS (
    SELECT *, year(close_date + INTERVAL 6 MONTH)::INT AS fiscal_year,
        stage = 'Closed Won' AS is_won, if(is_won, NULL, primary_lost_reason) AS reason
    FROM opportunities WHERE account_is_test = 'false' AND stage IN ('Closed Won', 'Closed Lost')
), counted AS (
    SELECT *,
        count(reason) OVER (PARTITION BY fiscal_year, owner_name, record_type_name, reason) AS uses
    FROM closed
)
SELECT fiscal_year, owner_name, record_type_name, count(*) FILTER (is_won) AS won,
    count(*) FILTER (NOT is_won) AS lost, avg(is_won::INT) AS win_rate,
    coalesce(sum(total_amount) FILTER (is_won), 0)::DECIMAL(28, 2) AS won_amount,
    median(age_days) FILTER (is_won) AS median_days_to_win,
    first(reason ORDER BY uses DESC, reason) AS top_lost_reason
FROM counted GROUP BY ALL
