WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY version_at, change_id NULLS FIRST) AS version_key
    FROM (${versions})
),
due AS (
    WITH schedules AS (SELECT * REPLACE (version_key AS schedule_id) FROM versions WHERE NOT is_delete),
    wanted AS (SELECT *, DATE '2025-09-30' AS last_wanted FROM (${resolved}))
    SELECT schedule_id AS version_key, occurrence_date FROM (${occurrences})
)
SELECT schedule_id, occurrence_date, change_id
FROM due JOIN versions AS v USING (version_key)
WHERE occurrence_date >= DATE '2025-07-01'
    AND version_key = (
        SELECT max(w.version_key) FROM versions AS w
        WHERE w.schedule_id = v.schedule_id AND w.version_at < occurrence_date::TIMESTAMP
    )
