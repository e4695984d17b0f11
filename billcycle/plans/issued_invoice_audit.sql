WITH marked AS (
    SELECT schedule_id, max(first_invoice_id) AS marked_invoice_id FROM item_schedules GROUP BY schedule_id
), ranked AS (
    SELECT *, first_value(invoice_id) OVER (
        PARTITION BY schedule_id ORDER BY invoice_date ASC NULLS LAST, invoice_id) AS first_id
    FROM issued_invoice_lines
), billed AS (
    SELECT schedule_id, count(DISTINCT invoice_id) AS n, coalesce(sum(invoice_amount), 0) AS amount,
           coalesce(sum(invoice_amount) FILTER (invoice_id <> first_id), 0) AS excess
    FROM ranked GROUP BY schedule_id
), findings AS (
    SELECT schedule_id, marked_invoice_id, coalesce(n, 0) AS invoice_count,
           coalesce(amount, 0) AS billed_amount, coalesce(excess, 0) AS excess_amount,
           coalesce(n, 0) > 1 AS billed_again,
           n IS NOT NULL AND marked_invoice_id IS NULL AS not_marked,
           marked_invoice_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM issued_invoice_lines l
               WHERE l.schedule_id = f.schedule_id AND l.invoice_id = f.marked_invoice_id) AS not_issued
    FROM (SELECT * FROM marked FULL JOIN billed USING (schedule_id)) f
)
SELECT * FROM findings WHERE billed_again OR not_marked OR not_issued
