SELECT schedule_id, derived_date, strftime(derived_date, '%d-%m-%Y') AS derived_date_text
FROM (${periodic_month_next})
