-- uses: closed_postings
SELECT if(counterparty[:4] IN ('CUST', 'VEND'), counterparty[11:], counterparty) AS party_name,
    account_group, post_month, count(*) AS lines, sum(signed_amount)::DECIMAL(28, 2) AS amount
FROM closed_postings GROUP BY ALL
