SELECT
    *,
    year(last_day(effective_date) + 1)::INTEGER AS next_year,
    month(last_day(effective_date) + 1)::INTEGER AS next_month
FROM effective_dates
