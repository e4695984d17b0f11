SELECT DISTINCT account_id, 'Z' AS line_type, CAST(NULL AS BIGINT) AS policy_term_id, 'Z' AS policy_reference,
       'CH' AS receivable_type, 'S' AS transaction_type, '18-999999999999999999' AS transaction_reference,
       CAST(10 AS DECIMAL(19,4)) AS transaction_amount, CAST(10 AS DECIMAL(19,4)) AS invoice_amount,
       TIMESTAMP '2024-05-06 01:00:00' AS effective_date
FROM billing_accounts
