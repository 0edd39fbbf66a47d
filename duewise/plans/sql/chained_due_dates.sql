WITH RECURSIVE members AS MATERIALIZED (
    SELECT schedule_id, derived_date AS own_date FROM (${resolved}) WHERE status = 'ok'
),
links AS (${counting_links}),
nodes AS (
    SELECT * FROM members
    WHERE schedule_id IN (SELECT schedule_id FROM links UNION SELECT waits_for_id FROM links)
),
stuck AS MATERIALIZED (${blocked_schedules}),
open_days AS (${house_days}),
releases (schedule_id, release) AS (
    SELECT schedule_id, own_date FROM nodes WHERE schedule_id NOT IN (FROM stuck)
    UNION
    SELECT
        l.schedule_id,
        if(
            lag_days > 0,
            coalesce(
                (SELECT list(day ORDER BY day) FROM open_days WHERE day > release)[lag_days], DATE 'infinity'
            ),
            release
        )
    FROM releases AS r JOIN links AS l ON l.waits_for_id = r.schedule_id
    WHERE l.schedule_id NOT IN (FROM stuck)
)
SELECT
    schedule_id,
    own_date,
    nullif(max(release), DATE 'infinity') AS ready_date,
    (ready_date - own_date)::INTEGER AS delay_days
FROM nodes LEFT JOIN releases USING (schedule_id)
GROUP BY schedule_id, own_date
