SELECT
    schedule_id, kind, every_n, weekday, day_of_month,
    effective_date, until_date, max_occurrences, end_unreadable
FROM (${rules})
