WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY schedule_id ORDER BY occurrence_date)
            - row_number() OVER (PARTITION BY schedule_id, outcome ORDER BY occurrence_date) AS run,
        occurrence_date = max(occurrence_date) OVER (PARTITION BY schedule_id) AS is_last
    FROM (${reconcile_completions})
)
SELECT
    schedule_id,
    min(occurrence_date) AS first_missed,
    max(occurrence_date) AS last_missed,
    count(*)::INTEGER AS n_missed,
    bool_or(is_last) AS still_open
FROM numbered
WHERE outcome = 'missed'
GROUP BY schedule_id, run
HAVING count(*) >= 2
