SELECT reversal_id, write_off_id, CAST(reversed_at AS DATE) AS reversal_date
FROM write_off_reversals
