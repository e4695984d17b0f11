WITH paid AS (
    SELECT destination_id AS schedule_id, SUM(amount) AS amount FROM payment_allocations a
    WHERE UPPER(RTRIM(allocation_type)) = 'IS'
      AND NOT EXISTS (SELECT 1 FROM payment_allocations b
                      WHERE b.transferred_from_id = a.allocation_id AND b.allocation_id <> a.allocation_id)
      AND NOT (expired_at IS NOT NULL AND transferred_from_id IS NULL)
      AND NOT (payment_id IN (SELECT payment_id FROM payment_reversals)
               AND COALESCE(UPPER(RTRIM(transaction_guid)) IN (SELECT UPPER(RTRIM(transaction_guid)) FROM payment_reversals
                                                               WHERE transaction_guid IS NOT NULL), FALSE))
    GROUP BY ALL),
credited AS (
    SELECT destination_id AS schedule_id, SUM(amount) AS amount FROM credit_allocations
    WHERE UPPER(RTRIM(allocation_status)) = 'A' GROUP BY ALL),
written_off AS (
    SELECT source_id AS schedule_id, SUM(COALESCE(original_amount, 0) - COALESCE(reversed, 0)) AS amount
    FROM write_offs LEFT JOIN (SELECT write_off_id, SUM(amount) AS reversed FROM write_off_reversals GROUP BY ALL) USING (write_off_id)
    WHERE UPPER(RTRIM(source_type)) = 'IS' GROUP BY ALL),
ledger AS (
    SELECT DISTINCT schedule_id, account_id, closed_to_cash_amount, closed_to_credit_amount, written_off_amount FROM item_schedules),
differences AS (
    SELECT schedule_id, account_id,
           CAST(COALESCE(closed_to_cash_amount, 0) - COALESCE(paid.amount, 0) AS DECIMAL(19,4)) AS cash_difference,
           CAST(COALESCE(closed_to_credit_amount, 0) - COALESCE(credited.amount, 0) AS DECIMAL(19,4)) AS credit_difference,
           CAST(COALESCE(written_off_amount, 0) - COALESCE(written_off.amount, 0) AS DECIMAL(19,4)) AS write_off_difference
    FROM ledger FULL JOIN paid USING (schedule_id) FULL JOIN credited USING (schedule_id) FULL JOIN written_off USING (schedule_id))
SELECT * FROM differences
WHERE schedule_id IS NOT NULL AND (cash_difference <> 0 OR credit_difference <> 0 OR write_off_difference <> 0)
