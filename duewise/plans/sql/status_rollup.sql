SELECT
    (3 - grouping(market) - grouping(kind) - grouping(status))::INTEGER AS depth,
    market,
    kind,
    status,
    count(*) AS n_schedules,
    count(derived_date) AS n_ok,
    avg(derived_date - effective_date) AS mean_wait_days
FROM (${resolved})
GROUP BY ROLLUP (market, kind, status)
HAVING count(*) > 0
