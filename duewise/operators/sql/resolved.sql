WITH open_days AS (SELECT 'house' AS calendar, day FROM (${house_days})),
keyed_rules AS (SELECT *, schedule_id AS rule_key, 'house' AS calendar FROM (${rules}))
SELECT * FROM (${first_dates})
