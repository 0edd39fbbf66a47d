-- The status and first date of each row of `keyed_rules`, on `open_days`.
WITH checked AS MATERIALIZED (
    SELECT
        *,
        CASE
            WHEN kind = 'unknown' THEN 'unknown_pattern'
            WHEN effective_date IS NULL THEN 'bad_effective_date'
            WHEN end_unreadable OR coalesce(every_n, 0) = 0
                OR (kind = 'weekly' AND weekday IS NULL)
                OR (kind = 'monthly_day' AND coalesce(day_of_month, 0) NOT BETWEEN 1 AND 31)
                THEN 'bad_parameter'
        END AS fault
    FROM keyed_rules
),
bounded AS (
    SELECT
        *,
        CASE
            WHEN kind IN ('one_time', 'daily', 'weekly') THEN effective_date + 6
            ELSE last_day(effective_date + to_months(every_n))
        END AS horizon
    FROM checked
    WHERE fault IS NULL AND kind <> 'business_daily'
),
earliest AS (
    SELECT rule_key, min(day) AS first_date FROM (${candidate_dates}) GROUP BY rule_key
    UNION ALL
    SELECT rule_key, day
    FROM checked AS c ASOF JOIN open_days AS o ON o.calendar = c.calendar AND c.effective_date <= o.day
    WHERE kind = 'business_daily'
)
SELECT
    *,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN first_date IS NULL THEN 'outside_calendar'
        WHEN first_date > until_date OR max_occurrences = 0 THEN 'ended'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', first_date, NULL) AS derived_date
FROM checked LEFT JOIN earliest USING (rule_key)
