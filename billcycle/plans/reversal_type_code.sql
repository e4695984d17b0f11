SELECT write_off_id, write_off_type,
       CASE upper(rtrim(write_off_type)) WHEN 'WO' THEN 'WOR' WHEN 'WA' THEN 'WAR' END AS reversal_type
FROM write_offs
