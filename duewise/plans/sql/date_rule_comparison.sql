WITH rivals AS (
    SELECT 'biweekly' AS comparison, first_occurrence + 14 AS old_date, after_two_weeks AS new_date
    FROM (${biweekly_schedules})
    UNION ALL
    SELECT 'first_business', this_month, if(this_month >= effective_date, this_month, next_month)
    FROM (${month_openings})
)
SELECT
    comparison,
    CASE
        WHEN old_date IS NULL THEN if(new_date IS NULL, 'neither', 'only_new')
        WHEN new_date IS NULL THEN 'only_old'
        ELSE if(old_date = new_date, 'same', 'moved')
    END AS outcome,
    count(*) AS n_rows,
    min(new_date - old_date)::INTEGER AS min_shift,
    max(new_date - old_date)::INTEGER AS max_shift,
    avg(new_date - old_date) AS mean_shift
FROM rivals
GROUP BY ALL
