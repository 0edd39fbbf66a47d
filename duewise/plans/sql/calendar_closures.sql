WITH closures AS (
    SELECT market, day + 1 AS closed_from, lead(day) OVER (PARTITION BY market ORDER BY day) - 1 AS closed_to
    FROM (${market_days})
    QUALIFY closed_from <= closed_to
)
SELECT
    *,
    (closed_to - closed_from + 1)::INTEGER AS n_days,
    len([d FOR d IN generate_series(closed_from, closed_to, INTERVAL 1 DAY) IF isodow(d) <= 5])::INTEGER
        AS n_weekdays,
    (
        SELECT count(*) FROM (${typed_schedules}) AS s
        WHERE s.market = c.market AND start_date BETWEEN closed_from AND closed_to
    ) AS n_starts
FROM closures AS c
