WITH numbered AS (
    SELECT
        day AS business_date,
        row_number() OVER (PARTITION BY last_day(day) ORDER BY day)::INTEGER AS day_no,
        row_number() OVER (PARTITION BY last_day(day) ORDER BY day DESC)::INTEGER AS day_no_from_end
    FROM (${house_days})
)
SELECT * FROM effective_dates JOIN numbered ON last_day(effective_date) = last_day(business_date)
