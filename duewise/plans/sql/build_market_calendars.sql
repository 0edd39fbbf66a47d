WITH days AS (
    SELECT market, unnest(generate_series(DATE '2022-01-01', DATE '2031-12-31', INTERVAL 1 DAY))::DATE AS trade_date
    FROM (SELECT DISTINCT market FROM holidays)
    EXCEPT
    SELECT market, holiday_date FROM holidays
)
SELECT *, row_number() OVER (PARTITION BY market ORDER BY trade_date)::INTEGER AS business_day_no
FROM days
WHERE isodow(trade_date) <= 5
