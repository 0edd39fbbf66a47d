WITH RECURSIVE members AS (SELECT schedule_id FROM schedules),
links AS (${counting_links}),
ties AS (
    SELECT schedule_id AS a, waits_for_id AS b FROM links UNION SELECT waits_for_id, schedule_id FROM links
),
reached (schedule_id, source_id) AS (
    SELECT a, a FROM ties
    UNION
    SELECT b, source_id FROM reached JOIN ties ON a = schedule_id WHERE source_id < b
),
grouped AS (SELECT schedule_id, min(source_id) AS group_id FROM reached GROUP BY schedule_id)
SELECT
    schedule_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    count(DISTINCT owner_id) OVER (PARTITION BY group_id) AS n_owners
FROM grouped JOIN schedules USING (schedule_id)
