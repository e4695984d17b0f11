SELECT c.account_id AS run_account_id, i.item_id, i.account_id, s.schedule_id, s.policy_term_id,
       s.installment_date, i.posted_at, c.allocation_status, c.amount
FROM credit_allocations c
JOIN bill_items i ON i.item_id = c.item_id
JOIN item_schedules s ON s.schedule_id = c.destination_id
JOIN policy_terms t ON t.policy_term_id = s.policy_term_id
WHERE c.account_id IN (SELECT account_id FROM billing_accounts)
