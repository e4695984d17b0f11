WITH base AS (
    SELECT s.account_id, s.schedule_id, s.item_id, i.policy_term_id, t.policy_reference, s.installment_date,
           i.original_amount AS transaction_amount,
           SUM(s.schedule_amount - s.redistributed_amount) AS billed
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
    JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
    WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
      AND s.installment_date <= TIMESTAMP '2024-02-06 00:00:00'
      AND upper(rtrim(s.installment_type)) <> 'M'
      AND upper(rtrim(s.closed_indicator)) = 'N'
      AND s.first_invoice_id IS NULL
      AND upper(rtrim(t.term_status)) <> 'PC'
      AND upper(rtrim(s.transaction_type)) <> 'REIN'
      AND upper(rtrim(t.hold_type)) <> 'HB'
      AND upper(rtrim(s.invoice_status)) <> 'R'
    GROUP BY s.account_id, s.schedule_id, s.item_id, i.policy_term_id, t.policy_reference, s.installment_date,
             i.original_amount
)
SELECT b.account_id, b.schedule_id, b.item_id, b.policy_term_id, b.policy_reference, b.installment_date,
       b.transaction_amount,
       CAST(b.billed
            - COALESCE((SELECT SUM(src.amount) FROM payment_allocations src
                        WHERE src.destination_id = b.schedule_id
                          AND upper(rtrim(src.allocation_type)) = 'IS'
                          AND src.allocation_id IN (
                              SELECT x.transferred_from_id FROM payment_allocations x
                              WHERE x.account_id = b.account_id
                                AND x.expired_at >= TIMESTAMP '2024-02-06 00:00:00'
                                AND x.expired_at < TIMESTAMP '2024-05-06 00:00:00'
                                AND upper(rtrim(x.expiration_reason)) = 'TROU')), 0)
            - COALESCE((SELECT SUM(pa.amount) FROM payment_allocations pa
                        WHERE pa.destination_id = b.schedule_id
                          AND pa.payment_id IN (
                              SELECT r.payment_id FROM payment_reversals r
                              WHERE r.payment_id IN (SELECT p.payment_id FROM payments p
                                                     WHERE p.initial_account_id = b.account_id)
                                AND r.created_at >= TIMESTAMP '2024-02-06 00:00:00'
                                AND r.created_at < TIMESTAMP '2024-05-06 00:00:00')
                          AND upper(rtrim(pa.transaction_guid)) IN (
                              SELECT upper(rtrim(r.transaction_guid)) FROM payment_reversals r
                              WHERE r.payment_id IN (SELECT p.payment_id FROM payments p
                                                     WHERE p.initial_account_id = b.account_id)
                                AND r.created_at >= TIMESTAMP '2024-02-06 00:00:00'
                                AND r.created_at < TIMESTAMP '2024-05-06 00:00:00'
                                AND r.transaction_guid IS NOT NULL)), 0)
            AS DECIMAL(19,4)) AS invoice_amount
FROM base b
