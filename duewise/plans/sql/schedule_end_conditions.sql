SELECT schedule_id, until_date, max_occurrences, end_unreadable FROM (${rules})
