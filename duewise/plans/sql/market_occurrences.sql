WITH open_days AS (SELECT market AS calendar, day FROM (${market_days})),
keyed_rules AS (SELECT *, schedule_id AS rule_key, market AS calendar FROM (${rules})),
wanted AS (SELECT *, DATE '2025-09-30' AS last_wanted FROM (${first_dates}))
SELECT schedule_id, market, kind, occurrence_no, occurrence_date
FROM (${numbered_candidates})
WHERE occurrence_date >= DATE '2025-07-01'
