WITH open_days AS (${market_days}),
days AS (
    SELECT market, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS checked_date
    FROM open_days
    GROUP BY market
),
facts AS (
    SELECT
        *,
        EXISTS (FROM open_days AS o WHERE o.market = d.market AND day = checked_date) AS is_open,
        EXISTS (FROM holidays AS h WHERE h.market = d.market AND holiday_date = checked_date) AS is_holiday
    FROM days AS d
)
SELECT
    market,
    checked_date,
    CASE
        WHEN is_open AND is_holiday THEN 'open_on_holiday'
        WHEN is_open AND isodow(checked_date) > 5 THEN 'open_on_weekend'
        WHEN NOT is_open AND NOT is_holiday AND isodow(checked_date) <= 5 THEN 'unexplained_closure'
    END AS finding
FROM facts
WHERE finding IS NOT NULL
