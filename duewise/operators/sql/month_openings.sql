SELECT
    *,
    (SELECT min(business_date) FROM business_dates
        WHERE last_day(business_date) = last_day(effective_date)) AS this_month,
    (SELECT min(business_date) FROM business_dates
        WHERE last_day(business_date) = last_day(last_day(effective_date) + 1)) AS next_month
FROM effective_dates
