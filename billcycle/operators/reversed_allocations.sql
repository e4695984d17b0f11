WITH pr AS (
  SELECT DISTINCT p.initial_account_id AS a, r.payment_id, upper(rtrim(r.transaction_guid)) AS guid
  FROM payment_reversals r
  JOIN payments p ON p.payment_id = r.payment_id
  WHERE p.initial_account_id IN (SELECT account_id FROM billing_accounts)
    AND r.created_at >= TIMESTAMP '2024-02-06 00:00:00' AND r.created_at < TIMESTAMP '2024-05-06 00:00:00'
)
SELECT acc.a AS run_account_id, p.allocation_id, p.destination_id, p.amount
FROM (SELECT DISTINCT a FROM pr) acc
JOIN payment_allocations p
  ON EXISTS (SELECT 1 FROM pr WHERE pr.a = acc.a AND pr.payment_id = p.payment_id)
 AND EXISTS (SELECT 1 FROM pr WHERE pr.a = acc.a AND pr.guid = upper(rtrim(p.transaction_guid)))
