WITH delivered AS (${market_days}),
corrected AS (SELECT market, trade_date AS day FROM (${apply_calendar_notices})),
dated AS (
    SELECT
        schedule_id,
        market,
        start_date,
        (SELECT min(day) FROM delivered AS o WHERE o.market = s.market AND day >= start_date) AS old_date,
        (SELECT min(day) FROM corrected AS o WHERE o.market = s.market AND day >= start_date) AS new_date
    FROM (${typed_schedules}) AS s
)
SELECT *, (new_date - old_date)::INTEGER AS shift_days FROM dated WHERE old_date IS DISTINCT FROM new_date
