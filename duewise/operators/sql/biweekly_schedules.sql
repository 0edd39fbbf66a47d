SELECT
    *,
    (SELECT min(start_date + k::INTEGER) FROM range(7) AS offsets (k)
        WHERE isodow(start_date + k::INTEGER) = weekday) AS first_occurrence,
    (SELECT min(start_date + k::INTEGER) FROM range(15, 22) AS offsets (k)
        WHERE isodow(start_date + k::INTEGER) = weekday) AS after_two_weeks
FROM (
    SELECT *, list_position(${weekday_names}, ${weekday_of_text}) AS weekday
    FROM (${typed_schedules})
    WHERE frequency = 'Every other Week'
)
