WITH checked AS (
    SELECT
        owner_id,
        schedule_id,
        status,
        unnest([
            if(kind = 'unknown', 'no_known_phrase', NULL),
            if(effective_date IS NULL, 'no_readable_start', NULL),
            if(kind = 'weekly' AND weekday IS NULL, 'no_weekday', NULL),
            if(kind = 'monthly_day' AND chosen_day_digits IS NULL, 'no_day_of_month', NULL),
            if(chosen_day_digits IS NOT NULL AND coalesce(day_of_month, 0) NOT BETWEEN 1 AND 31, 'day_out_of_range', NULL),
            if(every_n IS NULL OR every_n = 0, 'period_out_of_range', NULL),
            if(end_unreadable, 'unreadable_end', NULL),
            if(status = 'outside_calendar', 'no_open_day', NULL),
            if(if(status = 'ended', first_date, effective_date) > until_date, 'ends_before_first_date', NULL),
            if(max_occurrences = 0, 'count_is_zero', NULL)
        ]) AS fault,
        recurrence_text
    FROM (${resolved})
)
SELECT * FROM checked WHERE fault IS NOT NULL
