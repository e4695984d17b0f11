WITH coded AS (
    SELECT 'R01' AS rule_id, s.account_id AS run_account_id, s.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount AS transaction_amount, i.effective_date, i.receivable_type,
           SUM(s.schedule_amount - s.redistributed_amount) AS invoice_amount, s.schedule_id, s.item_id,
           MIN(upper(rtrim(s.transaction_type))) AS code
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
    JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
    WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(s.installment_type)) <> 'M'
      AND s.installment_date > TIMESTAMP '2024-02-06 00:00:00'
      AND s.installment_date <= TIMESTAMP '2024-05-06 00:00:00'
      AND upper(rtrim(t.term_status)) <> 'PC'
      AND upper(rtrim(t.hold_type)) <> 'HB'
      AND s.first_invoice_id IS NULL
    GROUP BY s.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference, i.original_amount,
             i.effective_date, i.receivable_type, s.schedule_id, s.item_id
    UNION ALL
    SELECT 'R02' AS rule_id, s.account_id AS run_account_id, s.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount AS transaction_amount, i.effective_date, i.receivable_type,
           SUM(s.schedule_amount - s.redistributed_amount) AS invoice_amount, s.schedule_id, s.item_id,
           MIN(upper(rtrim(s.transaction_type))) AS code
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
    JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
    WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(s.installment_type)) <> 'M'
      AND i.posted_at > TIMESTAMP '2024-02-06 00:44:00'
      AND s.installment_date <= TIMESTAMP '2024-02-06 00:00:00'
      AND i.item_amount > 0
    GROUP BY s.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference, i.original_amount,
             i.effective_date, i.receivable_type, s.schedule_id, s.item_id
    UNION ALL
    SELECT 'R03' AS rule_id, s.account_id AS run_account_id, s.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount AS transaction_amount, i.effective_date, i.receivable_type,
           SUM(s.schedule_amount - s.redistributed_amount) AS invoice_amount, s.schedule_id, s.item_id,
           MIN(upper(rtrim(s.transaction_type))) AS code
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
    JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
    WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(s.installment_type)) <> 'M'
      AND s.installment_date <= TIMESTAMP '2024-02-06 00:00:00'
      AND upper(rtrim(s.closed_indicator)) = 'N'
      AND s.first_invoice_id IS NULL
      AND upper(rtrim(t.term_status)) <> 'PC'
      AND upper(rtrim(s.transaction_type)) <> 'REIN'
      AND upper(rtrim(t.hold_type)) <> 'HB'
      AND upper(rtrim(s.invoice_status)) <> 'R'
    GROUP BY s.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference, i.original_amount,
             i.effective_date, i.receivable_type, s.schedule_id, s.item_id
    UNION ALL
    SELECT 'R04' AS rule_id, s.account_id AS run_account_id, s.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount AS transaction_amount, i.effective_date, i.receivable_type,
           SUM(s.schedule_amount - s.redistributed_amount) AS invoice_amount, s.schedule_id, s.item_id,
           MIN(upper(rtrim(s.transaction_type))) AS code
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
    JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
    WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(s.installment_type)) <> 'M'
      AND s.installment_date > TIMESTAMP '2024-05-06 00:00:00'
      AND upper(rtrim(t.term_status)) IN ('CN', 'CNP')
      AND s.first_invoice_id IS NULL
      AND upper(rtrim(t.hold_type)) <> 'HB'
    GROUP BY s.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference, i.original_amount,
             i.effective_date, i.receivable_type, s.schedule_id, s.item_id
    HAVING SUM(s.schedule_amount - s.closed_to_cash_amount - s.written_off_amount - s.closed_to_credit_amount - s.redistributed_amount) > 0
    UNION ALL
    SELECT 'R05', c.account_id, i.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount, i.effective_date, i.receivable_type,
           -SUM(c.amount), s.schedule_id, i.item_id, upper(rtrim(i.transaction_type))
    FROM credit_allocations c
    JOIN bill_items i ON i.item_id = c.item_id
    JOIN item_schedules s ON s.schedule_id = c.destination_id
    JOIN policy_terms t ON t.policy_term_id = s.policy_term_id
    WHERE c.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(c.allocation_status)) = 'A'
      AND i.posted_at >= TIMESTAMP '2024-02-06 00:00:00'
      AND s.installment_date > TIMESTAMP '2024-02-06 00:00:00'
      AND s.installment_date <= TIMESTAMP '2024-05-06 00:00:00'
      AND upper(rtrim(t.term_status)) <> 'PC'
      AND upper(rtrim(t.hold_type)) <> 'HB'
      AND s.first_invoice_id IS NULL
    GROUP BY c.account_id, i.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference,
             i.original_amount, i.effective_date, i.receivable_type, s.schedule_id, i.item_id, i.transaction_type
    UNION ALL
    SELECT 'R06', c.account_id, i.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount, i.effective_date, i.receivable_type,
           -SUM(c.amount), s.schedule_id, i.item_id, upper(rtrim(i.transaction_type))
    FROM credit_allocations c
    JOIN bill_items i ON i.item_id = c.item_id
    JOIN item_schedules s ON s.schedule_id = c.destination_id
    JOIN policy_terms t ON t.policy_term_id = s.policy_term_id
    WHERE c.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(c.allocation_status)) = 'A'
      AND s.installment_date > TIMESTAMP '2024-05-06 00:00:00'
      AND upper(rtrim(s.closed_indicator)) = 'N'
      AND s.first_invoice_id IS NULL
      AND upper(rtrim(t.term_status)) IN ('CN', 'CNP')
      AND upper(rtrim(t.hold_type)) <> 'HB'
    GROUP BY c.account_id, i.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference,
             i.original_amount, i.effective_date, i.receivable_type, s.schedule_id, i.item_id, i.transaction_type
    UNION ALL
    SELECT 'R07', c.account_id, i.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount, i.effective_date, i.receivable_type,
           -SUM(c.amount), s.schedule_id, i.item_id, upper(rtrim(i.transaction_type))
    FROM credit_allocations c
    JOIN bill_items i ON i.item_id = c.item_id
    JOIN item_schedules s ON s.schedule_id = c.destination_id
    JOIN policy_terms t ON t.policy_term_id = s.policy_term_id
    WHERE c.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(c.allocation_status)) = 'A'
      AND i.posted_at < TIMESTAMP '2024-02-06 00:00:00'
      AND s.installment_date > TIMESTAMP '2024-02-06 00:00:00'
      AND s.installment_date <= TIMESTAMP '2024-05-06 00:00:00'
      AND upper(rtrim(t.term_status)) <> 'PC'
      AND upper(rtrim(t.hold_type)) <> 'HB'
      AND s.first_invoice_id IS NULL
    GROUP BY c.account_id, i.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference,
             i.original_amount, i.effective_date, i.receivable_type, s.schedule_id, i.item_id, i.transaction_type
    UNION ALL
    SELECT 'R08', c.account_id, i.account_id, i.policy_term_id, t.policy_reference,
           i.transaction_reference, i.original_amount, i.effective_date, i.receivable_type,
           -SUM(c.amount), s.schedule_id, i.item_id, upper(rtrim(i.transaction_type))
    FROM credit_allocations c
    JOIN bill_items i ON i.item_id = c.item_id
    JOIN item_schedules s ON s.schedule_id = c.destination_id
    JOIN policy_terms t ON t.policy_term_id = s.policy_term_id
    WHERE c.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(c.allocation_status)) = 'A'
      AND i.posted_at < TIMESTAMP '2024-02-06 00:00:00'
      AND s.installment_date = TIMESTAMP '2024-02-06 00:00:00'
      AND upper(rtrim(t.term_status)) <> 'PC'
      AND upper(rtrim(t.hold_type)) <> 'HB'
      AND upper(rtrim(s.closed_indicator)) = 'N'
      AND upper(rtrim(s.invoice_status)) = 'N'
      AND upper(rtrim(s.transaction_type)) <> 'REIN'
    GROUP BY c.account_id, i.account_id, i.policy_term_id, t.policy_reference, i.transaction_reference,
             i.original_amount, i.effective_date, i.receivable_type, s.schedule_id, i.item_id, i.transaction_type
    UNION ALL
    SELECT 'R09', i.account_id, i.account_id, i.policy_term_id, t.policy_reference, '',
           -SUM(w.original_amount), w.requested_at, i.receivable_type, -SUM(w.original_amount),
           s.schedule_id, w.write_off_id, 'WO'
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id
    JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
    JOIN write_offs w ON w.source_id = s.schedule_id
     AND upper(rtrim(w.source_type)) = CASE WHEN COALESCE(s.policy_term_id, 0) <> 0 THEN 'IS' ELSE 'CH' END
    WHERE i.account_id IN (SELECT account_id FROM billing_accounts)
      AND upper(rtrim(t.term_status)) <> 'PC' AND upper(rtrim(t.hold_type)) <> 'HB'
      AND s.installment_date > TIMESTAMP '2024-02-06 00:00:00' AND s.installment_date <= TIMESTAMP '2024-05-06 00:00:00' AND s.first_invoice_id IS NULL
    GROUP BY i.account_id, i.policy_term_id, t.policy_reference, w.requested_at, i.receivable_type,
             s.schedule_id, w.write_off_id, w.write_off_type, s.installment_date
    UNION ALL
    SELECT 'R10', i.account_id, i.account_id, i.policy_term_id, t.policy_reference, '',
           SUM(r.amount), w.requested_at, i.receivable_type, SUM(r.amount), s.schedule_id, r.reversal_id,
           MIN(upper(rtrim(s.transaction_type)))
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id
    JOIN write_offs w ON w.source_id = s.schedule_id AND upper(rtrim(w.source_type)) = 'IS'
    JOIN policy_terms t ON t.policy_term_id = w.policy_term_id
    JOIN write_off_reversals r ON r.write_off_id = w.write_off_id
    WHERE i.account_id IN (SELECT account_id FROM billing_accounts) AND COALESCE(s.policy_term_id, 0) <> 0
    GROUP BY i.account_id, i.policy_term_id, t.policy_reference, w.requested_at, i.receivable_type,
             s.schedule_id, r.reversal_id, CAST(r.reversed_at AS DATE), w.write_off_type, s.installment_date
),
descriptions AS (
    SELECT upper(rtrim(code)) AS code, MIN(description) AS description FROM code_lists GROUP BY upper(rtrim(code))
),
lines AS (
    SELECT 'Z' AS line_type, account_id AS run_account_id, 'R00' AS rule_id, account_id,
           CAST(NULL AS BIGINT) AS policy_term_id, 'Z' AS policy_reference,
           '18-999999999999999999' AS transaction_reference, CAST(10 AS DECIMAL(19,4)) AS transaction_amount,
           TIMESTAMP '2024-05-06 01:00:00' AS effective_date, 'CH' AS receivable_type,
           CAST(10 AS DECIMAL(19,4)) AS invoice_amount, CAST(NULL AS VARCHAR) AS description
    FROM (SELECT DISTINCT account_id FROM billing_accounts)
    UNION ALL
    SELECT CASE WHEN c.rule_id IN ('R01', 'R02', 'R03', 'R04') THEN 'IS'
                WHEN c.rule_id IN ('R05', 'R06', 'R07', 'R08') THEN 'CR'
                WHEN c.rule_id = 'R09' THEN 'WO' ELSE 'WR' END,
           c.run_account_id, c.rule_id, c.account_id, c.policy_term_id, c.policy_reference,
           c.transaction_reference, c.transaction_amount, c.effective_date, c.receivable_type,
           CASE WHEN c.rule_id = 'R03' THEN c.invoice_amount - COALESCE(adj.amount, 0) ELSE c.invoice_amount END,
           d.description
    FROM coded c
    LEFT JOIN descriptions d ON d.code = c.code
    LEFT JOIN (
        SELECT run_account_id, destination_id, SUM(amount) AS amount FROM (
            SELECT DISTINCT x.account_id AS run_account_id, src.allocation_id, src.destination_id, src.amount
            FROM payment_allocations x
            JOIN payment_allocations src ON src.allocation_id = x.transferred_from_id
            WHERE x.expired_at >= TIMESTAMP '2024-02-06 00:00:00' AND x.expired_at < TIMESTAMP '2024-05-06 00:00:00' AND upper(rtrim(x.expiration_reason)) = 'TROU'
              AND upper(rtrim(src.allocation_type)) = 'IS'
        ) tf GROUP BY run_account_id, destination_id
        UNION ALL
        SELECT run_account_id, destination_id, SUM(amount) FROM (
            SELECT b.account_id AS run_account_id, pa.allocation_id, pa.destination_id, pa.amount
            FROM billing_accounts b
            JOIN payment_allocations pa
              ON pa.payment_id IN (SELECT r.payment_id FROM payment_reversals r JOIN payments p
                                   ON p.payment_id = r.payment_id
                                   WHERE p.initial_account_id = b.account_id
                                     AND r.created_at >= TIMESTAMP '2024-02-06 00:00:00' AND r.created_at < TIMESTAMP '2024-05-06 00:00:00')
             AND upper(rtrim(pa.transaction_guid)) IN (SELECT upper(rtrim(r.transaction_guid)) FROM payment_reversals r
                                   JOIN payments p ON p.payment_id = r.payment_id
                                   WHERE p.initial_account_id = b.account_id
                                     AND r.created_at >= TIMESTAMP '2024-02-06 00:00:00' AND r.created_at < TIMESTAMP '2024-05-06 00:00:00'
                                     AND r.transaction_guid IS NOT NULL)
        ) rv GROUP BY run_account_id, destination_id
    ) adj ON c.rule_id = 'R03' AND adj.run_account_id = c.run_account_id AND adj.destination_id = c.schedule_id
    UNION ALL
    SELECT 'WO', ch.account_id, 'R11', ch.account_id, 0, 'Z', '', -SUM(w.original_amount), NULL, 'CH',
           -SUM(w.original_amount), 'Charge'
    FROM charges ch
    JOIN write_offs w ON w.source_id = ch.charge_id AND upper(rtrim(w.source_type)) = 'CH'
    WHERE ch.account_id IN (SELECT account_id FROM billing_accounts)
      AND ch.installment_date > TIMESTAMP '2024-02-06 00:00:00' AND ch.installment_date <= TIMESTAMP '2024-05-06 00:00:00'
    GROUP BY ch.account_id, w.write_off_id, ch.charge_id, w.requested_at, w.write_off_type, ch.installment_date
    UNION ALL
    SELECT 'WR', ch.account_id, 'R12', w.account_id, 0, 'Z', '', SUM(r.amount), NULL, 'CH', SUM(r.amount), 'Charge'
    FROM charges ch
    JOIN write_offs w ON w.source_id = ch.charge_id AND upper(rtrim(w.source_type)) = 'CH'
    JOIN write_off_reversals r ON r.write_off_id = w.write_off_id
    WHERE ch.account_id IN (SELECT account_id FROM billing_accounts)
    GROUP BY ch.account_id, w.account_id, r.reversal_id, ch.charge_id, CAST(r.reversed_at AS DATE),
             w.write_off_type, ch.installment_date
)
SELECT run_account_id, rule_id, line_type, account_id, policy_term_id, policy_reference, transaction_reference,
       CAST(transaction_amount AS DECIMAL(19,4)) AS transaction_amount, effective_date, receivable_type,
       CAST(invoice_amount AS DECIMAL(19,4)) AS invoice_amount, description
FROM lines
WHERE account_id = run_account_id
