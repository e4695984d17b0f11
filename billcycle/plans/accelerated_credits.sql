SELECT c.account_id AS run_account_id, i.account_id, i.item_id, s.schedule_id, i.policy_term_id,
       t.policy_reference, s.installment_date, i.original_amount AS transaction_amount,
       CAST(-SUM(c.amount) AS DECIMAL(19,4)) AS invoice_amount
FROM credit_allocations c
JOIN bill_items i ON i.item_id = c.item_id
JOIN item_schedules s ON s.schedule_id = c.destination_id
JOIN policy_terms t ON t.policy_term_id = s.policy_term_id
WHERE c.account_id IN (SELECT account_id FROM billing_accounts)
  AND upper(rtrim(c.allocation_status)) = 'A'
  AND s.installment_date > TIMESTAMP '2024-05-06 00:00:00'
  AND upper(rtrim(s.closed_indicator)) = 'N'
  AND s.first_invoice_id IS NULL
  AND upper(rtrim(t.term_status)) IN ('CN', 'CNP')
  AND upper(rtrim(t.hold_type)) <> 'HB'
GROUP BY c.account_id, i.account_id, i.item_id, s.schedule_id, i.policy_term_id, t.policy_reference,
         s.installment_date, i.original_amount
