SELECT i.account_id, s.schedule_id, w.write_off_id, r.reversal_id, w.write_off_type, r.reversed_at, r.amount
FROM item_schedules s
JOIN bill_items i ON i.item_id = s.item_id
JOIN write_offs w ON w.source_id = s.schedule_id AND upper(rtrim(w.source_type)) = 'IS'
JOIN policy_terms t ON t.policy_term_id = w.policy_term_id
JOIN write_off_reversals r ON r.write_off_id = w.write_off_id
WHERE s.policy_term_id IS NOT NULL AND s.policy_term_id <> 0
  AND i.account_id IN (SELECT account_id FROM billing_accounts)
