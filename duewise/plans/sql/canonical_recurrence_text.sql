WITH working AS (
    SELECT *, if(every_n = 1, 'month', every_n || ' months') AS period
    FROM (${resolved})
    WHERE status = 'ok'
)
SELECT
    schedule_id,
    concat(
        'Occurs ',
        CASE kind
            WHEN 'one_time' THEN 'once'
            WHEN 'daily' THEN 'every day'
            WHEN 'business_daily' THEN 'every business day'
            WHEN 'weekly' THEN 'every ' || every_n || ' weeks on ' || dayname(derived_date)
            WHEN 'monthly_day' THEN 'day ' || day_of_month || ' of every ' || period
            ELSE 'the ' || replace(kind, '_', ' ') || ' day of every ' || period
        END,
        ' effective ' || strftime(effective_date, '%d-%b-%Y'),
        ' until ' || strftime(until_date, '%d-%b-%Y'),
        ' for ' || max_occurrences || ' occurrences'
    ) AS canonical_text
FROM working
