SELECT subsidiary, counterparty, post_date, account_label, department_path, amount,
    if(count(DISTINCT line_id) = 1, 'exported_again', 'entered_again') AS kind,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS lines,
    (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM ledger_lines WHERE post_date IS NOT NULL AND amount <> 0
GROUP BY subsidiary, counterparty, post_date, account_label, department_path, amount
HAVING lines > 1
