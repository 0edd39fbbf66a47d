WITH periodic AS (
    SELECT
        schedule_id,
        frequency,
        start_date,
        CASE frequency
            WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 WHEN 'Every 6 Months' THEN 6 WHEN 'Annually' THEN 12
        END AS step_months,
        CASE
            WHEN frequency = 'One-Time' THEN NULL
            WHEN regexp_matches(t, '\bday \d')
                THEN nullif(try_cast(regexp_extract(t, '\bday (\d+)', 1) AS INTEGER), 0)
            WHEN contains(t, 'first of') THEN 1
        END AS day_of_month
    FROM (${typed_schedules})
    WHERE step_months IS NOT NULL OR frequency = 'One-Time'
)
SELECT
    *,
    CASE
        WHEN frequency = 'One-Time' THEN start_date
        WHEN day_of_month IS NOT NULL THEN [
            d::DATE FOR d IN generate_series(start_date, start_date + 400, INTERVAL 1 DAY)
            IF datediff('month', start_date, d) IN (0, step_months)
                AND day(d) = least(day_of_month, day(last_day(d)))
        ][1]
    END AS derived_date
FROM periodic
