SELECT recurrence_text, effective_date, derived_date
FROM (${resolve_all_patterns})
WHERE pattern_type = 'biweekly'
