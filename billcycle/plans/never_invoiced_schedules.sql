SELECT schedule_id, account_id, invoice_status
FROM item_schedules
WHERE first_invoice_id IS NULL
