SELECT schedule_id, owner_id, min(schedule_id) OVER same_rule AS keep_id, count(*) OVER same_rule AS group_size
FROM (${rules})
WHERE owner_id IS NOT NULL AND kind <> 'unknown' AND effective_date IS NOT NULL
WINDOW same_rule AS (
    PARTITION BY
        owner_id, market, kind, every_n, weekday, day_of_month,
        effective_date, until_date, max_occurrences, end_unreadable
)
QUALIFY group_size > 1
