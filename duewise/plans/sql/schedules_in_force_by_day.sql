WITH periods AS (
    SELECT kind, effective_date, until_date
    FROM (${rules})
    WHERE kind NOT IN ('unknown', 'one_time') AND effective_date <= coalesce(until_date, DATE 'infinity')
),
days AS (
    SELECT *, unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM periods
)
SELECT
    report_date,
    kind,
    count(*) FILTER (report_date BETWEEN effective_date AND coalesce(until_date, report_date)) AS n_in_force,
    count(*) FILTER (report_date = effective_date) AS n_starting,
    count(*) FILTER (report_date = until_date) AS n_expiring
FROM days
GROUP BY ALL
