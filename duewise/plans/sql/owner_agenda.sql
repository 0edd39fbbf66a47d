WITH wanted AS (
    SELECT
        *,
        coalesce(
            greatest(derived_date, DATE '2025-06-30') + 10 * ${longest_pause},
            (SELECT max(business_date) FROM business_dates)
        ) AS last_wanted
    FROM (${resolved})
    WHERE owner_id IS NOT NULL
)
SELECT
    owner_id,
    row_number() OVER (PARTITION BY owner_id ORDER BY occurrence_date, schedule_id)::INTEGER AS agenda_no,
    schedule_id,
    occurrence_date
FROM (${occurrences})
WHERE occurrence_date >= DATE '2025-06-30'
QUALIFY agenda_no <= 10
