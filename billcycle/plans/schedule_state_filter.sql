SELECT 'not_manual' AS mode, schedule_id, account_id FROM item_schedules
WHERE upper(rtrim(installment_type)) <> 'M'
UNION ALL
SELECT 'open' AS mode, schedule_id, account_id FROM item_schedules
WHERE upper(rtrim(closed_indicator)) = 'N'
UNION ALL
SELECT 'not_reinstatement' AS mode, schedule_id, account_id FROM item_schedules
WHERE upper(rtrim(transaction_type)) <> 'REIN'
UNION ALL
SELECT 'not_status_r' AS mode, schedule_id, account_id FROM item_schedules
WHERE upper(rtrim(invoice_status)) <> 'R'
UNION ALL
SELECT 'status_n' AS mode, schedule_id, account_id FROM item_schedules
WHERE upper(rtrim(invoice_status)) = 'N'
