WITH wanted AS (SELECT *, DATE '2026-06-30' AS last_wanted FROM (${resolved}) WHERE owner_id IS NOT NULL),
due AS MATERIALIZED (
    SELECT owner_id, kind, date_trunc('month', occurrence_date)::DATE AS month_start
    FROM (${occurrences})
    WHERE occurrence_date >= DATE '2025-07-01'
),
months AS (
    SELECT
        owner_id,
        unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT owner_id FROM due)
)
SELECT
    owner_id,
    month_start,
    count(*) FILTER (kind IN ('daily', 'business_daily')) AS n_daily,
    count(*) FILTER (kind = 'weekly') AS n_weekly,
    count(*) FILTER (kind IN ('monthly_day', 'first_business', 'last_business')) AS n_monthly,
    count(*) FILTER (kind = 'one_time') AS n_one_time,
    count(kind) AS n_total,
    n_total - lag(n_total) OVER (PARTITION BY owner_id ORDER BY month_start) AS month_change
FROM months LEFT JOIN due USING (owner_id, month_start)
GROUP BY owner_id, month_start
