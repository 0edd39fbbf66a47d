WITH wanted AS MATERIALIZED (
    SELECT
        *,
        least(
            DATE '2099-12-31',
            derived_date + least(
                if(kind = 'one_time', 1, max_occurrences)::BIGINT * ${longest_pause}, 1000000
            )::INTEGER,
            if(kind LIKE '%business%', (SELECT max(business_date) FROM business_dates), NULL)
        ) AS last_wanted
    FROM (${resolved})
    WHERE status = 'ok' AND (kind = 'one_time' OR until_date IS NOT NULL OR max_occurrences IS NOT NULL)
)
SELECT
    schedule_id,
    count(occurrence_date)::INTEGER AS n_occurrences,
    max(occurrence_date) AS last_date,
    max_occurrences - n_occurrences AS unused_count
FROM wanted LEFT JOIN (${occurrences}) USING (schedule_id)
GROUP BY schedule_id, max_occurrences
