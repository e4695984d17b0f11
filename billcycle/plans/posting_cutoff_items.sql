SELECT 'after_production' AS mode, item_id, posted_at FROM bill_items
WHERE posted_at > TIMESTAMP '2024-02-06 00:44:00'
UNION ALL
SELECT 'since_last_invoice' AS mode, item_id, posted_at FROM bill_items
WHERE posted_at >= TIMESTAMP '2024-02-06 00:00:00'
UNION ALL
SELECT 'before_last_invoice' AS mode, item_id, posted_at FROM bill_items
WHERE posted_at < TIMESTAMP '2024-02-06 00:00:00'
