SELECT schedule_id, start_date, recurrence_text, after_two_weeks AS next_occurrence_date
FROM (${biweekly_schedules})
