SELECT s.account_id, s.schedule_id, s.item_id, i.policy_term_id, t.policy_reference, s.installment_date,
       i.original_amount AS transaction_amount,
       CAST(SUM(s.schedule_amount - s.redistributed_amount) AS DECIMAL(19,4)) AS invoice_amount
FROM item_schedules s
JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
  AND i.posted_at > TIMESTAMP '2024-02-06 00:44:00'
  AND s.installment_date <= TIMESTAMP '2024-02-06 00:00:00'
  AND i.item_amount > 0
  AND upper(rtrim(s.installment_type)) <> 'M'
GROUP BY s.account_id, s.schedule_id, s.item_id, i.policy_term_id, t.policy_reference, s.installment_date,
         i.original_amount
