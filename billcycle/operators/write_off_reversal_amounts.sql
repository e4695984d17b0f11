SELECT write_off_id, CAST(reversed_at AS DATE) AS reversal_date,
       COUNT(*) AS reversals, CAST(SUM(amount) AS DECIMAL(19,4)) AS reversed_amount
FROM write_off_reversals
GROUP BY write_off_id, CAST(reversed_at AS DATE)
