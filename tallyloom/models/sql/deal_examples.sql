SELECT opportunity_id,
    CASE stage WHEN 'Closed Won' THEN true WHEN 'Closed Lost' THEN false END AS won,
    CASE WHEN won IS NULL THEN 'open' WHEN close_date < DATE '2025-07-01' THEN 'train'
        ELSE 'test' END AS split
FROM opportunities WHERE account_is_test = 'false'
