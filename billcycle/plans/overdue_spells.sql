WITH reversed AS (SELECT payment_id, MIN(created_at) AS reversed_at FROM payment_reversals GROUP BY ALL),
changes AS (
    SELECT account_id, installment_date AS moment,
           schedule_amount - redistributed_amount - written_off_amount - closed_to_credit_amount AS amount
    FROM (SELECT DISTINCT * FROM item_schedules)
    UNION ALL
    SELECT initial_account_id, received_at, -payment_amount FROM payments
    UNION ALL
    SELECT initial_account_id, reversed_at, payment_amount FROM payments JOIN reversed USING (payment_id)
    WHERE received_at IS NOT NULL),
instants AS (
    SELECT account_id, moment, SUM(amount) AS change FROM changes
    WHERE account_id IS NOT NULL AND moment IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
owed AS (SELECT *, SUM(change) OVER (PARTITION BY account_id ORDER BY moment) AS owed FROM instants),
numbered AS (
    SELECT *, SUM(CASE WHEN owed > 0 AND owed - change <= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY account_id ORDER BY moment) AS spell
    FROM owed)
SELECT account_id, MIN(moment) FILTER (owed > 0) AS spell_start,
       MIN(moment) FILTER (owed <= 0) AS spell_end, CAST(MAX(owed) AS DECIMAL(19,4)) AS highest_owed
FROM numbered WHERE spell > 0 GROUP BY account_id, spell
