SELECT i.account_id, s.schedule_id, w.write_off_id,
       CASE WHEN s.policy_term_id IS NOT NULL AND s.policy_term_id <> 0 THEN 'IS' ELSE 'CH' END AS implied_type,
       s.installment_date, w.original_amount
FROM item_schedules s
JOIN bill_items i ON i.item_id = s.item_id
JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
JOIN write_offs w ON w.source_id = s.schedule_id
 AND upper(rtrim(w.source_type)) =
     CASE WHEN s.policy_term_id IS NOT NULL AND s.policy_term_id <> 0 THEN 'IS' ELSE 'CH' END
WHERE i.account_id IN (SELECT account_id FROM billing_accounts)
