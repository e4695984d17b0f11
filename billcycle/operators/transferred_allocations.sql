SELECT n.account_id AS run_account_id, p.allocation_id, p.destination_id, p.amount
FROM (SELECT DISTINCT account_id, transferred_from_id
      FROM payment_allocations
      WHERE account_id IN (SELECT account_id FROM billing_accounts)
        AND expired_at >= TIMESTAMP '2024-02-06 00:00:00' AND expired_at < TIMESTAMP '2024-05-06 00:00:00'
        AND upper(rtrim(expiration_reason)) = 'TROU') n
JOIN payment_allocations p ON p.allocation_id = n.transferred_from_id
WHERE upper(rtrim(p.allocation_type)) = 'IS'
