SELECT schedule_id, start_date, recurrence_text, first_occurrence, first_occurrence + 14 AS next_occurrence_date
FROM (${biweekly_schedules})
