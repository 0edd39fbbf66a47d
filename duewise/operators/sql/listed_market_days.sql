SELECT market, try_cast(trim(trade_date, ' ') AS DATE) AS day
FROM trade_dates
WHERE regexp_full_match(trade_date, ' *\d{4}-\d\d-\d\d *') AND year(day) > 0
