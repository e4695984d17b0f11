WITH debts AS (
    SELECT *, SUM(amount) OVER (PARTITION BY account_id ORDER BY installment_date NULLS LAST, schedule_id) AS stop
    FROM (SELECT DISTINCT schedule_id, account_id, installment_date,
                 schedule_amount - redistributed_amount - written_off_amount - closed_to_credit_amount AS amount
          FROM item_schedules)
    WHERE amount > 0),
paid AS (
    SELECT payment_id, initial_account_id AS account_id, payment_amount AS amount,
           SUM(payment_amount) OVER (PARTITION BY initial_account_id ORDER BY received_at NULLS LAST, payment_id) AS stop
    FROM payments p
    WHERE payment_amount > 0 AND initial_account_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM payment_reversals r WHERE r.payment_id = p.payment_id)),
covered AS (
    SELECT account_id, payment_id, schedule_id,
           LEAST(p.stop, d.stop) - GREATEST(p.stop - p.amount, d.stop - d.amount) AS covered_amount
    FROM paid p JOIN debts d USING (account_id)
    WHERE p.stop - p.amount < d.stop AND d.stop - d.amount < p.stop)
SELECT account_id, payment_id, schedule_id, CAST(covered_amount AS DECIMAL(19,4)) AS covered_amount FROM covered
UNION ALL
SELECT account_id, payment_id, NULL, CAST(amount - COALESCE(used, 0) AS DECIMAL(19,4))
FROM paid LEFT JOIN (SELECT payment_id, SUM(covered_amount) AS used FROM covered GROUP BY ALL) USING (payment_id)
WHERE amount > COALESCE(used, 0)
UNION ALL
SELECT account_id, NULL, schedule_id, CAST(amount - COALESCE(used, 0) AS DECIMAL(19,4))
FROM debts LEFT JOIN (SELECT schedule_id, SUM(covered_amount) AS used FROM covered GROUP BY ALL) USING (schedule_id)
WHERE amount > COALESCE(used, 0)
