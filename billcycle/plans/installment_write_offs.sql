SELECT i.account_id, w.write_off_id, s.schedule_id, i.policy_term_id, t.policy_reference, w.requested_at,
       w.write_off_type AS transaction_type, s.installment_date,
       CAST(-SUM(w.original_amount) AS DECIMAL(19,4)) AS invoice_amount
FROM item_schedules s
JOIN bill_items i ON i.item_id = s.item_id
JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
JOIN write_offs w ON w.source_id = s.schedule_id
 AND upper(rtrim(w.source_type)) = CASE WHEN COALESCE(s.policy_term_id, 0) <> 0 THEN 'IS' ELSE 'CH' END
WHERE i.account_id IN (SELECT account_id FROM billing_accounts)
  AND upper(rtrim(t.term_status)) <> 'PC'
  AND upper(rtrim(t.hold_type)) <> 'HB'
  AND s.installment_date > TIMESTAMP '2024-02-06 00:00:00'
  AND s.installment_date <= TIMESTAMP '2024-05-06 00:00:00'
  AND s.first_invoice_id IS NULL
GROUP BY i.account_id, w.write_off_id, s.schedule_id, i.policy_term_id, t.policy_reference, w.requested_at,
         w.write_off_type, s.installment_date
