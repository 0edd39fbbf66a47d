WITH wanted AS (
    SELECT
        *,
        coalesce(
            greatest(derived_date, DATE '2025-06-30') + ${longest_pause},
            (SELECT max(business_date) FROM business_dates)
        ) AS last_wanted
    FROM (${resolved})
)
SELECT
    schedule_id,
    max(occurrence_date) FILTER (occurrence_date < DATE '2025-06-30') AS previous_date,
    count(*) FILTER (occurrence_date < DATE '2025-06-30')::INTEGER AS n_past,
    min(occurrence_date) FILTER (occurrence_date >= DATE '2025-06-30') AS next_date
FROM (${occurrences})
GROUP BY schedule_id
