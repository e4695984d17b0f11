SELECT ch.account_id, ch.charge_id, w.write_off_id, ch.installment_date, w.write_off_type, w.original_amount
FROM charges ch
JOIN write_offs w ON w.source_id = ch.charge_id AND upper(rtrim(w.source_type)) = 'CH'
WHERE ch.account_id IN (SELECT account_id FROM billing_accounts)
