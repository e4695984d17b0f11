SELECT ch.account_id AS run_account_id, w.account_id, ch.charge_id, w.write_off_id, r.reversal_id,
       r.reversed_at, r.amount
FROM charges ch
JOIN write_offs w ON w.source_id = ch.charge_id AND upper(rtrim(w.source_type)) = 'CH'
JOIN write_off_reversals r ON r.write_off_id = w.write_off_id
WHERE ch.account_id IN (SELECT account_id FROM billing_accounts)
