WITH wanted AS (SELECT *, DATE '2025-12-31' AS last_wanted FROM (${resolved})),
days AS (SELECT DATE '2025-01-01' + k::INTEGER AS due_date FROM range(365) AS offsets (k))
SELECT
    due_date,
    due_date IN (${house_days}) AS is_open,
    count(schedule_id) AS n_due,
    count(DISTINCT owner_id) AS n_owners,
    avg(n_due) OVER (ORDER BY due_date ROWS 6 PRECEDING) AS mean_7_days
FROM days LEFT JOIN (${occurrences}) ON occurrence_date = due_date
GROUP BY due_date
