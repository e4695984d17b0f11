SELECT DISTINCT account_id,
       TIMESTAMP '2024-02-06 00:00:00' AS last_invoice_date,
       TIMESTAMP '2024-05-06 00:00:00' AS invoice_date,
       TIMESTAMP '2024-02-06 00:44:00' AS last_produced_at,
       CAST(0 AS BIGINT) AS include_pending_cancel,
       CAST(10 AS BIGINT) AS service_charge,
       TIMESTAMP '2024-05-06 01:00:00' AS run_ts
FROM billing_accounts
