WITH instants AS (
    SELECT *, [owner_id::VARCHAR, market, frequency, recurrence_text, start_date] AS content
    FROM (${versions})
    QUALIFY row_number() OVER (PARTITION BY schedule_id, version_at ORDER BY change_id DESC NULLS LAST) = 1
),
remaining AS (
    SELECT * FROM instants
    WINDOW in_order AS (PARTITION BY schedule_id ORDER BY version_at)
    QUALIFY is_delete OR lag(is_delete) OVER in_order OR content IS DISTINCT FROM lag(content) OVER in_order
),
periods AS (
    SELECT *, lead(version_at) OVER (PARTITION BY schedule_id ORDER BY version_at) AS valid_to FROM remaining
)
SELECT
    schedule_id,
    row_number() OVER (PARTITION BY schedule_id ORDER BY version_at)::INTEGER AS version_no,
    owner_id, market, frequency, recurrence_text, start_date,
    version_at AS valid_from,
    valid_to
FROM periods
WHERE NOT is_delete
