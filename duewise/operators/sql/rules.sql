WITH clauses AS (
    SELECT
        *,
        nullif(regexp_extract(t, 'effective (\d+([- ][a-z]+[- ]\d+)?)', 1), '') AS start_clause,
        nullif(regexp_extract(t, 'until (\d+([- ][a-z]+[- ]\d+)?)', 1), '') AS until_clause,
        nullif(regexp_extract(t, 'for (\d+) occurrences', 1), '') AS count_digits,
        nullif(regexp_extract(t, 'every (\d+) weeks', 1), '') AS week_digits,
        nullif(regexp_extract(t, 'every (\d+) months', 1), '') AS month_digits,
        nullif(regexp_extract(t, 'day (\d+) of every', 1), '') AS day_digits,
        nullif(regexp_extract(t, '\bday (\d+)', 1), '') AS loose_day_digits,
        CASE frequency
            WHEN 'Monthly' THEN '1' WHEN 'Quarterly' THEN '3'
            WHEN 'Every 6 Months' THEN '6' WHEN 'Annually' THEN '12'
        END AS label_digits
    FROM (${typed_schedules})
),
kinds AS (
    SELECT
        *,
        CASE
            WHEN frequency = 'One-Time' THEN 'one_time'
            WHEN contains(t, 'every business day') THEN 'business_daily'
            WHEN contains(t, 'every day') OR contains(t, 'occurs daily') THEN 'daily'
            WHEN week_digits IS NOT NULL OR contains(t, 'every two weeks') THEN 'weekly'
            WHEN contains(t, 'first business day') THEN 'first_business'
            WHEN contains(t, 'last business day') THEN 'last_business'
            WHEN day_digits IS NOT NULL OR contains(t, 'first of every') THEN 'monthly_day'
            WHEN frequency = 'Every other Week' THEN 'weekly'
            WHEN label_digits IS NOT NULL THEN 'monthly_day'
            ELSE 'unknown'
        END AS kind,
        CASE
            WHEN kind = 'weekly' THEN coalesce(week_digits, '2')
            WHEN kind IN ('monthly_day', 'first_business', 'last_business')
                THEN coalesce(month_digits, label_digits, '1')
            ELSE '1'
        END AS period_digits,
        CASE
            WHEN kind <> 'monthly_day' THEN NULL
            WHEN day_digits IS NOT NULL THEN day_digits
            WHEN contains(t, 'first of every') THEN '1'
            WHEN loose_day_digits IS NOT NULL THEN loose_day_digits
            WHEN contains(t, 'first of') THEN '1'
        END AS chosen_day_digits
    FROM clauses
),
typed AS (
    SELECT
        *,
        [${date_of_clause} FOR clause IN [start_clause, until_clause]] AS dates,
        [
            if(try_cast(digits AS INTEGER) <= 9999, try_cast(digits AS INTEGER), NULL)
            FOR digits IN [period_digits, chosen_day_digits, count_digits]
        ] AS numbers
    FROM kinds
)
SELECT
    *,
    numbers[1] AS every_n,
    if(kind = 'weekly', list_position(${weekday_names}, ${weekday_of_text}), NULL) AS weekday,
    numbers[2] AS day_of_month,
    dates[1] AS text_date,
    coalesce(start_date, text_date) AS effective_date,
    dates[2] AS until_date,
    numbers[3] AS max_occurrences,
    (until_clause IS NOT NULL AND until_date IS NULL)
        OR (count_digits IS NOT NULL AND max_occurrences IS NULL) AS end_unreadable
FROM typed
