WITH open_days AS (SELECT market AS calendar, day FROM (${market_days})),
ends AS (
    SELECT calendar AS market, max(day) AS last_open, count(*) FILTER (day >= '2025-06-30') AS open_days_left
    FROM open_days
    GROUP BY calendar
),
keyed_rules AS (
    SELECT *, schedule_id AS rule_key, market AS calendar FROM (${rules}) WHERE kind LIKE '%business%'
),
wanted AS MATERIALIZED (
    SELECT *, last_open AS last_wanted FROM (${first_dates}) JOIN ends USING (market) WHERE status = 'ok'
),
cut_short AS (
    SELECT w.market
    FROM wanted AS w
    ANTI JOIN (${numbered_candidates}) AS o ON o.schedule_id = w.schedule_id AND occurrence_no = max_occurrences
    WHERE until_date IS NULL OR until_date > last_open
)
SELECT *, (SELECT count(*) FROM cut_short AS c WHERE c.market = ends.market) AS n_cut_short FROM ends
