SELECT
    schedule_id,
    frequency,
    recurrence_text,
    raw_start_date,
    start_date,
    CASE
        WHEN coalesce(trim(recurrence_text, ' '), '') = '' THEN 'missing_text'
        WHEN trim(raw_start_date, ' ') <> '' AND start_date IS NULL THEN 'bad_start_date'
        ELSE 'accepted'
    END AS outcome
FROM (${typed_schedules})
