SELECT change_id, schedule_id, changed_at, kind, status, derived_date
FROM (${resolved_changes})
WHERE NOT is_delete
