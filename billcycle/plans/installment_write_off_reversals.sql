SELECT i.account_id, r.reversal_id, s.schedule_id, CAST(r.reversed_at AS DATE) AS reversal_date,
       i.policy_term_id, t.policy_reference, w.requested_at AS effective_date,
       CASE upper(rtrim(w.write_off_type)) WHEN 'WO' THEN 'WOR' WHEN 'WA' THEN 'WAR' END AS transaction_type,
       s.installment_date, CAST(SUM(r.amount) AS DECIMAL(19,4)) AS invoice_amount
FROM item_schedules s
JOIN bill_items i ON i.item_id = s.item_id
JOIN write_offs w ON w.source_id = s.schedule_id AND upper(rtrim(w.source_type)) = 'IS'
JOIN policy_terms t ON t.policy_term_id = w.policy_term_id
JOIN write_off_reversals r ON r.write_off_id = w.write_off_id
WHERE i.account_id IN (SELECT account_id FROM billing_accounts)
  AND COALESCE(s.policy_term_id, 0) <> 0
GROUP BY i.account_id, r.reversal_id, s.schedule_id, CAST(r.reversed_at AS DATE), i.policy_term_id,
         t.policy_reference, w.requested_at, w.write_off_type, s.installment_date
