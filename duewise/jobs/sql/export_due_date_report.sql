SELECT
    schedule_id,
    nullif(recurrence_text, '') AS recurrence_text,
    status,
    strftime(derived_date, '%d-%m-%Y') AS derived_date_text
FROM (${resolved})
