-- uses: latest_closed_case
SELECT DISTINCT account_id,
    account_id IN (SELECT account_id FROM latest_closed_case) AS cancelled,
    if(md5(account_id)[1] IN ('0', '1', '2', '3'), 'test', 'train') AS split
FROM opportunities WHERE account_id IS NOT NULL
