SELECT
    schedule_id, start_date AS column_date, text_date, effective_date,
    (text_date - start_date)::INTEGER AS days_apart
FROM (${rules})
