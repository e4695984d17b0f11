SELECT a.account_id,
       CAST(COALESCE((SELECT SUM(b.balance) FROM bill_items i JOIN (
            SELECT item_id, SUM(schedule_amount - closed_to_cash_amount - written_off_amount
                                - closed_to_credit_amount - redistributed_amount) AS balance
            FROM item_schedules GROUP BY item_id) b ON b.item_id = i.item_id
          WHERE i.account_id = a.account_id), 0) AS DECIMAL(19,4)) AS open_balance,
       (SELECT COUNT(*) FROM bill_items i JOIN (
            SELECT item_id, SUM(schedule_amount - closed_to_cash_amount - written_off_amount
                                - closed_to_credit_amount - redistributed_amount) AS balance
            FROM item_schedules GROUP BY item_id) b ON b.item_id = i.item_id
          WHERE i.account_id = a.account_id AND b.balance > 0) AS owing_items,
       (SELECT COUNT(*) FROM bill_items i JOIN (
            SELECT item_id, SUM(schedule_amount - closed_to_cash_amount - written_off_amount
                                - closed_to_credit_amount - redistributed_amount) AS balance
            FROM item_schedules GROUP BY item_id) b ON b.item_id = i.item_id
          WHERE i.account_id = a.account_id AND b.balance < 0) AS credit_items
FROM billing_accounts a
