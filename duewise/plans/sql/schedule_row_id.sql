SELECT schedule_id, start_date, row_number() OVER (ORDER BY start_date NULLS FIRST, schedule_id) AS row_id
FROM (${typed_schedules})
