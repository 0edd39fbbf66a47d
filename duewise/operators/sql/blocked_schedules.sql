WITH RECURSIVE ancestors (schedule_id, ancestor) AS (
    SELECT schedule_id, waits_for_id FROM links
    UNION
    SELECT a.schedule_id, l.waits_for_id FROM ancestors AS a JOIN links AS l ON l.schedule_id = a.ancestor
)
SELECT schedule_id FROM ancestors
WHERE ancestor IN (SELECT schedule_id FROM ancestors WHERE schedule_id = ancestor)
