SELECT item_id,
       CAST(SUM(schedule_amount - closed_to_cash_amount - written_off_amount - closed_to_credit_amount
                - redistributed_amount) AS DECIMAL(19,4)) AS balance
FROM item_schedules
GROUP BY item_id
