SELECT policy_term_id, hold_type
FROM policy_terms
WHERE upper(rtrim(hold_type)) <> 'HB'
