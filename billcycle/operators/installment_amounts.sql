SELECT schedule_id,
       CAST(SUM(schedule_amount - redistributed_amount) AS DECIMAL(19,4)) AS billable,
       CAST(SUM(written_off_amount) AS DECIMAL(19,4)) AS written_off,
       CAST(SUM(redistributed_amount) AS DECIMAL(19,4)) AS redistributed
FROM item_schedules
GROUP BY schedule_id
