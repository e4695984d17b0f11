SELECT * FROM (
    SELECT s.account_id, s.schedule_id, s.item_id, i.policy_term_id, t.policy_reference, s.installment_date,
           i.original_amount AS transaction_amount,
           CAST(SUM(s.schedule_amount - s.redistributed_amount) AS DECIMAL(19,4)) AS invoice_amount,
           CAST(SUM(s.schedule_amount - s.closed_to_cash_amount - s.written_off_amount
                    - s.closed_to_credit_amount - s.redistributed_amount) AS DECIMAL(19,4)) AS open_balance
    FROM item_schedules s
    JOIN bill_items i ON i.item_id = s.item_id AND i.account_id = s.account_id
    JOIN policy_terms t ON t.policy_term_id = i.policy_term_id
    WHERE s.account_id IN (SELECT account_id FROM billing_accounts)
      AND s.installment_date > TIMESTAMP '2024-05-06 00:00:00'
      AND upper(rtrim(s.installment_type)) <> 'M'
      AND upper(rtrim(t.term_status)) IN ('CN', 'CNP')
      AND s.first_invoice_id IS NULL
      AND upper(rtrim(t.hold_type)) <> 'HB'
    GROUP BY s.account_id, s.schedule_id, s.item_id, i.policy_term_id, t.policy_reference, s.installment_date,
             i.original_amount
) WHERE open_balance > 0
