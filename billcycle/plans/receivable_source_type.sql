SELECT DISTINCT schedule_id, policy_term_id,
       CASE WHEN policy_term_id IS NOT NULL AND policy_term_id <> 0 THEN 'IS' ELSE 'CH' END AS source_type
FROM item_schedules
