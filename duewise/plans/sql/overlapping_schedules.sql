WITH periods AS MATERIALIZED (
    SELECT
        schedule_id,
        owner_id,
        {'market': market, 'kind': kind, 'n': every_n, 'weekday': weekday, 'day': day_of_month} AS pattern,
        effective_date AS first_day,
        coalesce(until_date, DATE 'infinity') AS final_day
    FROM (${rules})
    WHERE kind NOT IN ('unknown', 'one_time') AND first_day <= final_day
)
SELECT
    a.schedule_id,
    a.owner_id,
    count(*) AS n_overlaps,
    min(greatest(a.first_day, b.first_day)) AS first_shared_date
FROM periods AS a
JOIN periods AS b ON a.owner_id = b.owner_id AND a.pattern IS NOT DISTINCT FROM b.pattern
WHERE a.schedule_id <> b.schedule_id AND a.first_day <= b.final_day AND b.first_day <= a.final_day
GROUP BY ALL
