WITH open_days AS (${market_days})
SELECT
    schedule_id,
    market,
    start_date,
    (SELECT max(day, 5)[5] FROM open_days AS o WHERE o.market = s.market AND day < start_date) AS reminder_date,
    (SELECT min(day, 2)[2] FROM open_days AS o WHERE o.market = s.market AND day > start_date) AS settlement_date
FROM (${typed_schedules}) AS s
