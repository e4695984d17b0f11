SELECT CAST(f.flag AS BIGINT) AS flag, t.policy_term_id
FROM (VALUES (0), (1), (2)) AS f(flag)
JOIN policy_terms t
  ON f.flag = 1 OR (f.flag = 0 AND upper(rtrim(t.term_status)) <> 'PC')
