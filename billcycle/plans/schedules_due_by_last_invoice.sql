SELECT schedule_id, account_id, installment_date
FROM item_schedules
WHERE installment_date <= TIMESTAMP '2024-02-06 00:00:00'
