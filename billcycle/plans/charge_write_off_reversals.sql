SELECT ch.account_id AS run_account_id, w.account_id, r.reversal_id, ch.charge_id,
       CAST(r.reversed_at AS DATE) AS reversal_date,
       CASE upper(rtrim(w.write_off_type)) WHEN 'WO' THEN 'WOR' WHEN 'WA' THEN 'WAR' END AS transaction_type,
       ch.installment_date, CAST(SUM(r.amount) AS DECIMAL(19,4)) AS invoice_amount,
       CAST(0 AS BIGINT) AS policy_term_id, 'Z' AS policy_reference, 'CH' AS receivable_type,
       'Charge' AS description
FROM charges ch
JOIN write_offs w ON w.source_id = ch.charge_id AND upper(rtrim(w.source_type)) = 'CH'
JOIN write_off_reversals r ON r.write_off_id = w.write_off_id
WHERE ch.account_id IN (SELECT account_id FROM billing_accounts)
GROUP BY ch.account_id, w.account_id, r.reversal_id, ch.charge_id, CAST(r.reversed_at AS DATE),
         w.write_off_type, ch.installment_date
