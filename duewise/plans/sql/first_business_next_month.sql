SELECT id, effective_date, next_month AS next_first_business_date FROM (${month_openings})
