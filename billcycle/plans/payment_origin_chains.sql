WITH RECURSIVE steps AS (
    SELECT allocation_id AS origin_id, account_id AS origin_account_id, allocation_id, 0 AS transfers,
           transferred_from_id IS NOT NULL AS source_missing
    FROM payment_allocations a
    WHERE NOT EXISTS (SELECT 1 FROM payment_allocations b WHERE b.allocation_id = a.transferred_from_id)
    UNION ALL
    SELECT s.origin_id, s.origin_account_id, a.allocation_id, s.transfers + 1, s.source_missing
    FROM steps s JOIN payment_allocations a ON a.transferred_from_id = s.allocation_id)
SELECT a.allocation_id, s.origin_id, s.origin_account_id, s.transfers,
       COALESCE(s.source_missing, FALSE) AS source_missing, s.origin_id IS NULL AS in_circle
FROM payment_allocations a LEFT JOIN steps s USING (allocation_id)
