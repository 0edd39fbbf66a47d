WITH wanted AS (
    SELECT
        *,
        coalesce(
            (SELECT min(business_date) FROM business_dates WHERE business_date > DATE '2025-09-30'),
            DATE '2025-09-30'
        ) AS last_wanted
    FROM (${resolved})
),
due AS MATERIALIZED (${occurrences}),
closed AS (
    SELECT
        schedule_id,
        occurrence_date,
        (SELECT min(business_date) FROM business_dates WHERE business_date > occurrence_date) AS moved_to
    FROM due ANTI JOIN business_dates ON business_date = occurrence_date
    WHERE occurrence_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
)
SELECT c.*, (moved_to - c.occurrence_date)::INTEGER AS days_moved, d.schedule_id IS NOT NULL AS collides
FROM closed AS c LEFT JOIN due AS d ON d.schedule_id = c.schedule_id AND d.occurrence_date = moved_to
