WITH calendars AS (
    SELECT market, min(day) AS first_open, max(day) AS last_open, list(DISTINCT last_day(day)) AS months
    FROM (${market_days})
    GROUP BY market
),
placed AS (
    SELECT
        market,
        first_open,
        last_open,
        CASE
            WHEN start_date IS NULL THEN 'undated'
            WHEN first_open IS NULL THEN 'no_calendar'
            WHEN start_date < first_open THEN 'before'
            WHEN start_date > last_open THEN 'after'
            WHEN NOT list_contains(months, last_day(start_date)) THEN 'empty_month'
            ELSE 'covered'
        END AS place
    FROM (${typed_schedules}) LEFT JOIN calendars USING (market)
)
SELECT
    market,
    first_open,
    last_open,
    count(*) AS n_schedules,
    count(*) FILTER (place = 'undated') AS n_undated,
    count(*) FILTER (place = 'no_calendar') AS n_no_calendar,
    count(*) FILTER (place = 'before') AS n_before,
    count(*) FILTER (place = 'after') AS n_after,
    count(*) FILTER (place = 'empty_month') AS n_empty_month,
    count(*) FILTER (place = 'covered') AS n_covered
FROM placed
GROUP BY ALL
