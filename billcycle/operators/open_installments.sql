SELECT schedule_id, account_id, open_balance
FROM (
  SELECT schedule_id, min(account_id) AS account_id,
         CAST(SUM(schedule_amount - closed_to_cash_amount - written_off_amount - closed_to_credit_amount
                  - redistributed_amount) AS DECIMAL(19,4)) AS open_balance
  FROM item_schedules
  GROUP BY schedule_id
) g
WHERE open_balance > 0
