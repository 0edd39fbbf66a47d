WITH calendars AS (
    SELECT market, list(day) AS days, min(day) AS first_open, max(day) AS last_open
    FROM (${market_days})
    GROUP BY market
),
spans AS (
    SELECT
        *,
        saved_at::DATE AS saved_date,
        least(saved_date, start_date) AS earlier,
        greatest(saved_date, start_date) AS later
    FROM (${typed_schedules})
)
SELECT
    schedule_id,
    saved_date,
    start_date,
    (start_date - saved_date)::INTEGER AS calendar_days,
    CASE
        WHEN earlier >= first_open AND later <= last_open
        THEN (sign(calendar_days) * len([d FOR d IN days IF d > earlier AND d <= later]))::INTEGER
    END AS business_days
FROM spans LEFT JOIN calendars USING (market)
