WITH tranches AS (
    SELECT sales_region, last_day(close_date) AS first_month,
        coalesce(nullif(greatest(try_cast(round(subscription_term) AS INT), 0), 0), 12)::HUGEINT
            AS term,
        coalesce(sum(total_software_net) * 100, 0)::HUGEINT AS cents
    FROM opportunities WHERE account_is_test = 'false' AND stage = 'Closed Won' GROUP BY ALL
), aged AS (
    SELECT *, last_day(day) AS month_end, date_diff('month', first_month, day) AS age,
        sign(cents) * ((2 * abs(cents) * least(age, term) + term) // (2 * term)) AS before_month,
        sign(cents) * ((2 * abs(cents) * least(age + 1, term) + term) // (2 * term)) AS to_date
    FROM tranches
    JOIN generate_series(DATE '2023-07-01', DATE '2026-05-01', INTERVAL 1 MONTH) AS m (day)
        ON first_month <= last_day(day)
)
SELECT sales_region, month_end,
    (sum(if(age > 0, cents - before_month, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
        AS opening_deferred,
    (sum(if(age = 0, cents, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS booked,
    (sum(to_date - before_month)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS earned,
    (opening_deferred + booked - earned)::DECIMAL(28, 2) AS closing_deferred
FROM aged GROUP BY sales_region, month_end
