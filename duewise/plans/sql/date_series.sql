SELECT
    schedule_id,
    day_offset,
    start_date + day_offset AS series_date,
    (dayofweek(series_date) + 1)::INTEGER AS weekday_sunday,
    start_date + day_offset IN (${house_days}) AS is_open
FROM (
    SELECT schedule_id, start_date, unnest(range(366))::INTEGER AS day_offset
    FROM (${typed_schedules})
    WHERE frequency = 'Every other Week' AND start_date IS NOT NULL
)
