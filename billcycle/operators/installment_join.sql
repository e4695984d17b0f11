SELECT s.account_id, s.schedule_id, s.item_id, i.policy_term_id, s.installment_date, i.posted_at,
       t.term_status, t.hold_type
FROM item_schedules s
JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
