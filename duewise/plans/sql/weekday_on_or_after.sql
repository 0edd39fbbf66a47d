SELECT schedule_id, start_date, weekday, first_occurrence FROM (${biweekly_schedules})
