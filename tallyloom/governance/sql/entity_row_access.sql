-- uses: income_statement_dense
SELECT entry_id AS user_id, subsidiary AS user_group,
    (SELECT count(*) FROM income_statement_dense WHERE entity = subsidiary) AS visible_rows,
    (SELECT coalesce(sum(amount), 0) FROM income_statement_dense WHERE entity = subsidiary)
        ::DECIMAL(28, 2) AS visible_amount
FROM service_directory WHERE entry_kind = 'User'
