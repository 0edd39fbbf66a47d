WITH merged AS MATERIALIZED (${merge_schedule_changes}),
earlier AS MATERIALIZED (${resolve_schedules}),
later AS (
    WITH schedules AS (SELECT * FROM merged)
    SELECT * FROM (${resolve_schedules})
)
SELECT
    schedule_id,
    later.status,
    later.derived_date,
    earlier.derived_date AS previous_date,
    CASE
        WHEN earlier.status IS NULL THEN 'inserted'
        WHEN earlier.status <> later.status OR earlier.derived_date IS DISTINCT FROM later.derived_date
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM later LEFT JOIN earlier USING (schedule_id)
