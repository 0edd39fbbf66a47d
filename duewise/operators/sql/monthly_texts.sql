SELECT
    *,
    (
        SELECT min(effective_date + k::INTEGER)
        FROM range(63) AS offsets (k)
        WHERE day_num > 0
            AND day(effective_date + k::INTEGER) = least(day_num, day(last_day(effective_date + k::INTEGER)))
    ) AS derived_date
FROM (${text_components})
