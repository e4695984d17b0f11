SELECT write_off_id, source_id, upper(rtrim(source_type)) AS source_type,
       CAST(-SUM(original_amount) AS DECIMAL(19,4)) AS write_off_amount
FROM write_offs
GROUP BY write_off_id, source_id, upper(rtrim(source_type))
