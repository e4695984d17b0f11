SELECT p.payment_id, p.initial_account_id AS account_id, p.payment_amount, p.received_at,
       ARG_MAX(q.payment_id, (q.received_at, q.payment_id)) AS earlier_payment_id
FROM payments p JOIN payments q
  ON q.initial_account_id = p.initial_account_id AND q.payment_amount = p.payment_amount
 AND (q.received_at < p.received_at OR (q.received_at = p.received_at AND q.payment_id < p.payment_id))
 AND q.received_at >= p.received_at - INTERVAL 168 HOURS
WHERE p.payment_amount > 0
  AND NOT EXISTS (SELECT 1 FROM payment_reversals r WHERE r.payment_id = q.payment_id AND r.created_at <= p.received_at)
GROUP BY ALL
