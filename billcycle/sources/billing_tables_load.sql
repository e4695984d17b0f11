SELECT 'billing_accounts' AS table_name, COUNT(*) AS row_count FROM billing_accounts
UNION ALL
SELECT 'policy_terms' AS table_name, COUNT(*) AS row_count FROM policy_terms
UNION ALL
SELECT 'bill_items' AS table_name, COUNT(*) AS row_count FROM bill_items
UNION ALL
SELECT 'item_schedules' AS table_name, COUNT(*) AS row_count FROM item_schedules
UNION ALL
SELECT 'credit_allocations' AS table_name, COUNT(*) AS row_count FROM credit_allocations
UNION ALL
SELECT 'payments' AS table_name, COUNT(*) AS row_count FROM payments
UNION ALL
SELECT 'payment_allocations' AS table_name, COUNT(*) AS row_count FROM payment_allocations
UNION ALL
SELECT 'payment_reversals' AS table_name, COUNT(*) AS row_count FROM payment_reversals
UNION ALL
SELECT 'charges' AS table_name, COUNT(*) AS row_count FROM charges
UNION ALL
SELECT 'write_offs' AS table_name, COUNT(*) AS row_count FROM write_offs
UNION ALL
SELECT 'write_off_reversals' AS table_name, COUNT(*) AS row_count FROM write_off_reversals
UNION ALL
SELECT 'code_lists' AS table_name, COUNT(*) AS row_count FROM code_lists
