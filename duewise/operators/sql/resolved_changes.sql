WITH schedules AS (
    SELECT DISTINCT * REPLACE (change_id AS schedule_id), schedule_id AS changed_id FROM schedule_changes
)
SELECT * REPLACE (changed_id AS schedule_id) FROM (${resolved})
