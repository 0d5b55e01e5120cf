SELECT last_day(first_day::DATE) AS post_month
FROM range(DATE '2023-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS calendar(first_day)
