SELECT schedule_id, start_date, recurrence_text FROM (${typed_schedules})
