WITH wanted AS (SELECT *, DATE '2025-12-31' AS last_wanted FROM (${resolved}))
SELECT
    date_trunc('month', occurrence_date)::DATE AS month_start,
    kind,
    count(*) AS n_occurrences,
    count(DISTINCT schedule_id) AS n_schedules,
    min(occurrence_date) AS first_date,
    max(occurrence_date) AS last_date
FROM (${occurrences})
WHERE year(occurrence_date) = 2025
GROUP BY ALL
