SELECT 'expiry' AS mode, payment_id, allocation_id, expired_at AS event_time
FROM payment_allocations
WHERE expired_at >= TIMESTAMP '2024-02-06 00:00:00' AND expired_at < TIMESTAMP '2024-05-06 00:00:00'
UNION ALL
SELECT 'reversal' AS mode, payment_id, CAST(NULL AS BIGINT) AS allocation_id, created_at AS event_time
FROM payment_reversals
WHERE created_at >= TIMESTAMP '2024-02-06 00:00:00' AND created_at < TIMESTAMP '2024-05-06 00:00:00'
