SELECT
    recurrence_text,
    effective_date,
    day_num,
    CASE
        WHEN day_num > day(last_day(effective_date)) THEN last_day(effective_date)
        WHEN day_num > 0 THEN make_date(year(effective_date), month(effective_date), day_num)
    END AS same_month_date
FROM (${text_components})
