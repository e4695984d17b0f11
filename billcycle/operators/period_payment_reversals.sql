SELECT DISTINCT p.initial_account_id AS run_account_id, r.payment_id, upper(rtrim(r.transaction_guid)) AS transaction_guid
FROM payment_reversals r
JOIN payments p ON p.payment_id = r.payment_id
WHERE p.initial_account_id IN (SELECT account_id FROM billing_accounts)
  AND r.created_at >= TIMESTAMP '2024-02-06 00:00:00' AND r.created_at < TIMESTAMP '2024-05-06 00:00:00'
