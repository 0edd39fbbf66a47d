SELECT (SELECT max(saved_at)::DATE FROM schedules) + k::INTEGER AS trade_date
FROM range(366) AS offsets (k)
WHERE isodow(trade_date) <= 5
