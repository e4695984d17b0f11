SELECT account_id, item_id, destination_id, CAST(-SUM(amount) AS DECIMAL(19,4)) AS credit_amount
FROM credit_allocations
WHERE upper(rtrim(allocation_status)) = 'A'
GROUP BY account_id, item_id, destination_id
