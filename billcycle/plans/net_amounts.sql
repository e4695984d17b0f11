SELECT schedule_id,
       CAST(schedule_amount - redistributed_amount AS DECIMAL(19,4)) AS billable_amount,
       CAST(schedule_amount - closed_to_cash_amount - written_off_amount - closed_to_credit_amount
            - redistributed_amount AS DECIMAL(19,4)) AS open_amount
FROM item_schedules
