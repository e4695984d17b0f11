SELECT 'policy_terms' AS table_name, 'term_status' AS column_name, upper(rtrim(term_status)) AS code,
       COUNT(DISTINCT term_status) AS spellings, COUNT(*) AS row_count
FROM policy_terms GROUP BY upper(rtrim(term_status))
UNION ALL
SELECT 'policy_terms' AS table_name, 'hold_type' AS column_name, upper(rtrim(hold_type)) AS code,
       COUNT(DISTINCT hold_type) AS spellings, COUNT(*) AS row_count
FROM policy_terms GROUP BY upper(rtrim(hold_type))
UNION ALL
SELECT 'bill_items' AS table_name, 'receivable_type' AS column_name, upper(rtrim(receivable_type)) AS code,
       COUNT(DISTINCT receivable_type) AS spellings, COUNT(*) AS row_count
FROM bill_items GROUP BY upper(rtrim(receivable_type))
UNION ALL
SELECT 'bill_items' AS table_name, 'transaction_type' AS column_name, upper(rtrim(transaction_type)) AS code,
       COUNT(DISTINCT transaction_type) AS spellings, COUNT(*) AS row_count
FROM bill_items GROUP BY upper(rtrim(transaction_type))
UNION ALL
SELECT 'item_schedules' AS table_name, 'installment_type' AS column_name, upper(rtrim(installment_type)) AS code,
       COUNT(DISTINCT installment_type) AS spellings, COUNT(*) AS row_count
FROM item_schedules GROUP BY upper(rtrim(installment_type))
UNION ALL
SELECT 'item_schedules' AS table_name, 'transaction_type' AS column_name, upper(rtrim(transaction_type)) AS code,
       COUNT(DISTINCT transaction_type) AS spellings, COUNT(*) AS row_count
FROM item_schedules GROUP BY upper(rtrim(transaction_type))
UNION ALL
SELECT 'item_schedules' AS table_name, 'invoice_status' AS column_name, upper(rtrim(invoice_status)) AS code,
       COUNT(DISTINCT invoice_status) AS spellings, COUNT(*) AS row_count
FROM item_schedules GROUP BY upper(rtrim(invoice_status))
UNION ALL
SELECT 'item_schedules' AS table_name, 'closed_indicator' AS column_name, upper(rtrim(closed_indicator)) AS code,
       COUNT(DISTINCT closed_indicator) AS spellings, COUNT(*) AS row_count
FROM item_schedules GROUP BY upper(rtrim(closed_indicator))
UNION ALL
SELECT 'credit_allocations' AS table_name, 'allocation_status' AS column_name, upper(rtrim(allocation_status)) AS code,
       COUNT(DISTINCT allocation_status) AS spellings, COUNT(*) AS row_count
FROM credit_allocations GROUP BY upper(rtrim(allocation_status))
UNION ALL
SELECT 'payment_allocations' AS table_name, 'allocation_type' AS column_name, upper(rtrim(allocation_type)) AS code,
       COUNT(DISTINCT allocation_type) AS spellings, COUNT(*) AS row_count
FROM payment_allocations GROUP BY upper(rtrim(allocation_type))
UNION ALL
SELECT 'payment_allocations' AS table_name, 'expiration_reason' AS column_name, upper(rtrim(expiration_reason)) AS code,
       COUNT(DISTINCT expiration_reason) AS spellings, COUNT(*) AS row_count
FROM payment_allocations GROUP BY upper(rtrim(expiration_reason))
UNION ALL
SELECT 'charges' AS table_name, 'invoice_status' AS column_name, upper(rtrim(invoice_status)) AS code,
       COUNT(DISTINCT invoice_status) AS spellings, COUNT(*) AS row_count
FROM charges GROUP BY upper(rtrim(invoice_status))
UNION ALL
SELECT 'charges' AS table_name, 'charge_type' AS column_name, upper(rtrim(charge_type)) AS code,
       COUNT(DISTINCT charge_type) AS spellings, COUNT(*) AS row_count
FROM charges GROUP BY upper(rtrim(charge_type))
UNION ALL
SELECT 'write_offs' AS table_name, 'source_type' AS column_name, upper(rtrim(source_type)) AS code,
       COUNT(DISTINCT source_type) AS spellings, COUNT(*) AS row_count
FROM write_offs GROUP BY upper(rtrim(source_type))
UNION ALL
SELECT 'write_offs' AS table_name, 'write_off_type' AS column_name, upper(rtrim(write_off_type)) AS code,
       COUNT(DISTINCT write_off_type) AS spellings, COUNT(*) AS row_count
FROM write_offs GROUP BY upper(rtrim(write_off_type))
UNION ALL
SELECT 'code_lists' AS table_name, 'code' AS column_name, upper(rtrim(code)) AS code,
       COUNT(DISTINCT code) AS spellings, COUNT(*) AS row_count
FROM code_lists GROUP BY upper(rtrim(code))
