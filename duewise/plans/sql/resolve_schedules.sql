SELECT schedule_id, kind, effective_date, status, derived_date FROM (${resolved})
