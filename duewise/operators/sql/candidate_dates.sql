-- The candidates of each row of `bounded` from its effective date to its `horizon`, on `open_days`.
WITH month_edges AS (
    SELECT calendar, 'first_business' AS kind, min(day) AS day FROM open_days GROUP BY calendar, last_day(day)
    UNION ALL
    SELECT calendar, 'last_business', max(day) FROM open_days GROUP BY calendar, last_day(day)
),
every_day AS (
    SELECT
        rule_key, calendar, kind, every_n, weekday, day_of_month, effective_date,
        unnest(generate_series(effective_date, horizon, INTERVAL 1 DAY))::DATE AS day
    FROM bounded
)
SELECT rule_key, d.day
FROM every_day AS d
LEFT JOIN open_days AS o ON o.calendar = d.calendar AND o.day = d.day
LEFT JOIN month_edges AS e ON e.calendar = d.calendar AND e.day = d.day AND e.kind = d.kind
WHERE CASE d.kind
    WHEN 'one_time' THEN d.day = effective_date
    WHEN 'daily' THEN true
    WHEN 'business_daily' THEN o.day IS NOT NULL
    WHEN 'weekly' THEN isodow(d.day) = weekday AND (d.day - effective_date) // 7 % every_n = 0
    ELSE datediff('month', effective_date, d.day) % every_n = 0
        AND if(d.kind = 'monthly_day', day(d.day) = least(day_of_month, day(last_day(d.day))), e.day IS NOT NULL)
END
