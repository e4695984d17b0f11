SELECT item_id, account_id, item_amount
FROM bill_items
WHERE item_amount > 0
