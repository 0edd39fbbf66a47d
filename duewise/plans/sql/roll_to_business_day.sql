SELECT
    *,
    if(last_day(following_date) = last_day(effective_date), following_date, preceding_date)
        AS modified_following_date
FROM (
    SELECT
        *,
        (SELECT min(business_date) FROM business_dates WHERE business_date >= effective_date) AS following_date,
        (SELECT max(business_date) FROM business_dates WHERE business_date <= effective_date) AS preceding_date
    FROM effective_dates
)
