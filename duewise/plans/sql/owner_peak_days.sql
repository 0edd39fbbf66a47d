WITH wanted AS (SELECT *, DATE '2025-12-31' AS last_wanted FROM (${resolved}) WHERE owner_id IS NOT NULL)
SELECT
    owner_id,
    row_number() OVER (PARTITION BY owner_id ORDER BY count(*) DESC, occurrence_date)::INTEGER AS peak_no,
    occurrence_date AS due_date,
    count(*) AS n_due,
    count(*) / sum(count(*)) OVER (PARTITION BY owner_id) AS share
FROM (${occurrences})
WHERE occurrence_date >= DATE '2025-07-01'
GROUP BY owner_id, occurrence_date
QUALIFY peak_no <= 3
