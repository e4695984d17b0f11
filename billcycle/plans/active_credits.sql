SELECT item_id, destination_id, account_id, amount
FROM credit_allocations
WHERE upper(rtrim(allocation_status)) = 'A'
