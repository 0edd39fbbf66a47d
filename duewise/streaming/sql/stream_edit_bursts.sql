WITH paused AS (
    SELECT *, changed_at > lag(changed_at) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM schedule_changes)
    WINDOW in_order AS (PARTITION BY schedule_id ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS burst_no
    FROM paused
    WINDOW in_order AS (PARTITION BY schedule_id ORDER BY changed_at, change_id)
)
SELECT
    schedule_id,
    min(changed_at) AS burst_start,
    max(changed_at) AS burst_end,
    count(*) AS n_changes,
    last(change_id ORDER BY changed_at, change_id) AS last_change_id,
    last(is_delete ORDER BY changed_at, change_id) AS ends_deleted
FROM numbered
GROUP BY schedule_id, burst_no
