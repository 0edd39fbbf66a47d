WITH open_days AS (${market_days}),
joint_days AS (SELECT * FROM open_days WHERE day IN (${house_days}))
SELECT
    schedule_id,
    market,
    start_date,
    (SELECT min(day) FROM open_days AS o WHERE o.market = s.market AND day >= start_date) AS market_date,
    (SELECT min(day) FROM joint_days AS o WHERE o.market = s.market AND day >= start_date) AS joint_date
FROM (${typed_schedules}) AS s
