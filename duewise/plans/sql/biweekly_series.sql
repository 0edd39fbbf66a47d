SELECT schedule_id, k + 1 AS occurrence_no, first_occurrence + 14 * k AS occurrence_date
FROM (SELECT *, unnest(range(30))::INTEGER AS k FROM (${biweekly_schedules}))
WHERE occurrence_date <= start_date + 365
