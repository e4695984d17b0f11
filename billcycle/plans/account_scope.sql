SELECT schedule_id, account_id, installment_date,
       TIMESTAMP '2024-02-06 00:00:00' AS last_invoice_date,
       TIMESTAMP '2024-05-06 00:00:00' AS invoice_date,
       TIMESTAMP '2024-02-06 00:44:00' AS last_produced_at
FROM item_schedules
WHERE account_id IN (SELECT account_id FROM billing_accounts)
