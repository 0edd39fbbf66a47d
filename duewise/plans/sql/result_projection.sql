SELECT recurrence_text, derived_date_text FROM (${monthly_next})
