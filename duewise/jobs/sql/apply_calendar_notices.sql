WITH listed AS (SELECT market, day AS trade_date, true AS is_listed FROM (${market_days})),
deciding AS (
    SELECT market, affected_date AS trade_date, notice_id, is_open
    FROM calendar_notices
    WHERE affected_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, affected_date ORDER BY announced_at DESC, notice_id DESC) = 1
)
SELECT market, trade_date, notice_id, is_listed IS NOT NULL AS was_listed
FROM listed FULL JOIN deciding USING (market, trade_date)
WHERE is_open IS NOT false
