SELECT ch.account_id, w.write_off_id, ch.charge_id, w.requested_at, w.write_off_type AS transaction_type,
       ch.installment_date, CAST(-SUM(w.original_amount) AS DECIMAL(19,4)) AS invoice_amount,
       CAST(0 AS BIGINT) AS policy_term_id, 'Z' AS policy_reference, 'CH' AS receivable_type,
       'Charge' AS description
FROM charges ch
JOIN write_offs w ON w.source_id = ch.charge_id AND upper(rtrim(w.source_type)) = 'CH'
WHERE ch.account_id IN (SELECT account_id FROM billing_accounts)
  AND ch.installment_date > TIMESTAMP '2024-02-06 00:00:00'
  AND ch.installment_date <= TIMESTAMP '2024-05-06 00:00:00'
GROUP BY ch.account_id, w.write_off_id, ch.charge_id, w.requested_at, w.write_off_type, ch.installment_date
