SELECT recurrence_text, derived_date, strftime(derived_date, '%d-%m-%Y') AS derived_date_text
FROM (${monthly_texts})
