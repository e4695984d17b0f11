WITH n AS (
  SELECT DISTINCT account_id, transferred_from_id
  FROM payment_allocations
  WHERE account_id IN (SELECT account_id FROM billing_accounts)
    AND expired_at >= TIMESTAMP '2024-02-06 00:00:00' AND expired_at < TIMESTAMP '2024-05-06 00:00:00'
    AND upper(rtrim(expiration_reason)) = 'TROU'
), transferred AS (
  SELECT n.account_id AS run_account_id, p.destination_id, SUM(p.amount) AS amount
  FROM n JOIN payment_allocations p ON p.allocation_id = n.transferred_from_id
  WHERE upper(rtrim(p.allocation_type)) = 'IS'
  GROUP BY n.account_id, p.destination_id
), pr AS (
  SELECT DISTINCT p.initial_account_id AS a, r.payment_id, upper(rtrim(r.transaction_guid)) AS guid
  FROM payment_reversals r
  JOIN payments p ON p.payment_id = r.payment_id
  WHERE p.initial_account_id IN (SELECT account_id FROM billing_accounts)
    AND r.created_at >= TIMESTAMP '2024-02-06 00:00:00' AND r.created_at < TIMESTAMP '2024-05-06 00:00:00'
), reversed AS (
  SELECT acc.a AS run_account_id, p.destination_id, SUM(p.amount) AS amount
  FROM (SELECT DISTINCT a FROM pr) acc
  JOIN payment_allocations p
    ON EXISTS (SELECT 1 FROM pr WHERE pr.a = acc.a AND pr.payment_id = p.payment_id)
   AND EXISTS (SELECT 1 FROM pr WHERE pr.a = acc.a AND pr.guid = upper(rtrim(p.transaction_guid)))
  GROUP BY acc.a, p.destination_id
), pairs AS (
  SELECT run_account_id, destination_id FROM transferred WHERE destination_id IS NOT NULL
  UNION
  SELECT run_account_id, destination_id FROM reversed WHERE destination_id IS NOT NULL
)
SELECT k.run_account_id, k.destination_id,
       CAST(COALESCE(t.amount, 0) AS DECIMAL(19,4)) AS transferred_amount,
       CAST(COALESCE(r.amount, 0) AS DECIMAL(19,4)) AS reversed_amount
FROM pairs k
LEFT JOIN transferred t ON t.run_account_id = k.run_account_id AND t.destination_id = k.destination_id
LEFT JOIN reversed r ON r.run_account_id = k.run_account_id AND r.destination_id = k.destination_id
