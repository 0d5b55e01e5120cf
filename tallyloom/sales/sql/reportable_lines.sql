SELECT * FROM opportunity_lines JOIN opportunities USING (opportunity_id)
WHERE opportunity_close_date = close_date AND account_is_test = 'false'
    AND NOT contains(product_name, 'CoverPlan') AND NOT contains(product_name, 'Cover Plan')
    AND (record_type_name IS DISTINCT FROM 'Renewal'
        OR coalesce(total_amount, 0) >= coalesce(current_arr, 0))
