SELECT
    schedule_id, owner_id, market, frequency, recurrence_text, start_date,
    saved_at AS version_at, NULL::BIGINT AS change_id, false AS is_delete
FROM schedules
UNION ALL
SELECT DISTINCT
    schedule_id, owner_id, market, frequency, recurrence_text, start_date,
    changed_at, change_id, is_delete
FROM schedule_changes
