SELECT 'not_pending_cancel' AS mode, policy_term_id, term_status FROM policy_terms
WHERE upper(rtrim(term_status)) <> 'PC'
UNION ALL
SELECT 'cancelled' AS mode, policy_term_id, term_status FROM policy_terms
WHERE upper(rtrim(term_status)) IN ('CN', 'CNP')
