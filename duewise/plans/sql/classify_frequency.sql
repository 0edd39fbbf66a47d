WITH classes AS (
    SELECT
        *,
        CASE frequency
            WHEN 'Annually' THEN 'annual'
            WHEN 'Every 6 Months' THEN 'half_yearly'
            WHEN 'Every other Week' THEN 'bi_weekly'
            WHEN 'Quarterly' THEN 'quarterly'
            WHEN 'One-Time' THEN 'one_time'
            WHEN 'Monthly' THEN if(regexp_matches(t, '(first|last) business day'), 'business_day', 'monthly')
            WHEN 'Daily' THEN CASE
                WHEN regexp_matches(t, '(every|first|last) business day') THEN 'business_day'
                WHEN contains(t, 'every day') THEN 'daily'
            END
        END AS pattern_type
    FROM (${typed_schedules})
)
SELECT
    schedule_id,
    frequency,
    recurrence_text,
    pattern_type,
    CASE
        WHEN pattern_type = 'daily' THEN 'every'
        WHEN pattern_type = 'bi_weekly' THEN ${weekday_of_text}
        WHEN pattern_type = 'business_day'
            THEN [word FOR word IN ['every', 'first', 'last'] IF contains(t, word || ' business day')][1]
        WHEN pattern_type <> 'one_time' THEN coalesce(
            nullif(regexp_extract(t, '\bday (\d+)', 1), ''),
            if(pattern_type = 'monthly' AND contains(t, 'first of'), '1', NULL)
        )
    END AS pattern_value
FROM classes
