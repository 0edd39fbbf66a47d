WITH RECURSIVE members AS (SELECT schedule_id FROM schedules),
links AS (${counting_links}),
nodes AS (SELECT schedule_id FROM links UNION SELECT waits_for_id FROM links),
stuck AS MATERIALIZED (${blocked_schedules}),
depths (schedule_id, depth) AS (
    SELECT schedule_id, 0 FROM nodes WHERE schedule_id NOT IN (FROM stuck)
    UNION
    SELECT l.schedule_id, depth + 1
    FROM depths AS d JOIN links AS l ON l.waits_for_id = d.schedule_id
    WHERE l.schedule_id NOT IN (FROM stuck)
)
SELECT
    schedule_id,
    (SELECT count(DISTINCT waits_for_id) FROM links AS l WHERE l.schedule_id = n.schedule_id)::INTEGER
        AS n_waits_for,
    schedule_id IN (FROM stuck) AS blocked,
    (SELECT max(depth) FROM depths AS d WHERE d.schedule_id = n.schedule_id) AS stage
FROM nodes AS n
