WITH open_days AS (SELECT market AS calendar, day FROM (${market_days})),
keyed_rules AS (SELECT *, schedule_id AS rule_key, market AS calendar FROM (${rules}))
SELECT schedule_id, market, kind, status, derived_date FROM (${first_dates})
