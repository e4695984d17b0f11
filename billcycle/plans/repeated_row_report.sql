SELECT 'billing_accounts' AS table_name,
       (SELECT COUNT(*) FROM billing_accounts) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_accounts)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT account_id FROM billing_accounts WHERE account_id IS NOT NULL
                              GROUP BY account_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'policy_terms' AS table_name,
       (SELECT COUNT(*) FROM policy_terms) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM policy_terms)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT policy_term_id FROM policy_terms WHERE policy_term_id IS NOT NULL
                              GROUP BY policy_term_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'bill_items' AS table_name,
       (SELECT COUNT(*) FROM bill_items) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bill_items)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT item_id FROM bill_items WHERE item_id IS NOT NULL
                              GROUP BY item_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'item_schedules' AS table_name,
       (SELECT COUNT(*) FROM item_schedules) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_schedules)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT schedule_id FROM item_schedules WHERE schedule_id IS NOT NULL
                              GROUP BY schedule_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'credit_allocations' AS table_name,
       (SELECT COUNT(*) FROM credit_allocations) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM credit_allocations)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT item_id FROM credit_allocations WHERE item_id IS NOT NULL
                              GROUP BY item_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'payments' AS table_name,
       (SELECT COUNT(*) FROM payments) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL
                              GROUP BY payment_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'payment_allocations' AS table_name,
       (SELECT COUNT(*) FROM payment_allocations) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment_allocations)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT allocation_id FROM payment_allocations WHERE allocation_id IS NOT NULL
                              GROUP BY allocation_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'payment_reversals' AS table_name,
       (SELECT COUNT(*) FROM payment_reversals) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment_reversals)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT payment_id FROM payment_reversals WHERE payment_id IS NOT NULL
                              GROUP BY payment_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'charges' AS table_name,
       (SELECT COUNT(*) FROM charges) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM charges)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT charge_id FROM charges WHERE charge_id IS NOT NULL
                              GROUP BY charge_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'write_offs' AS table_name,
       (SELECT COUNT(*) FROM write_offs) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM write_offs)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT write_off_id FROM write_offs WHERE write_off_id IS NOT NULL
                              GROUP BY write_off_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'write_off_reversals' AS table_name,
       (SELECT COUNT(*) FROM write_off_reversals) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM write_off_reversals)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT reversal_id FROM write_off_reversals WHERE reversal_id IS NOT NULL
                              GROUP BY reversal_id HAVING COUNT(*) >= 2)) AS repeated_first_column
UNION ALL
SELECT 'code_lists' AS table_name,
       (SELECT COUNT(*) FROM code_lists) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM code_lists)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT code FROM code_lists WHERE code IS NOT NULL
                              GROUP BY code HAVING COUNT(*) >= 2)) AS repeated_first_column
