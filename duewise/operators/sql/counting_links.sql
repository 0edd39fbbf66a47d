SELECT DISTINCT schedule_id, waits_for_id, lag_days
FROM schedule_links
WHERE schedule_id <> waits_for_id
    AND schedule_id IN (SELECT schedule_id FROM members)
    AND waits_for_id IN (SELECT schedule_id FROM members)
