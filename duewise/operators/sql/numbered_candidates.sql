-- The occurrences of each ok row of `wanted` up to its `last_wanted` date, on `open_days`.
WITH bounded AS MATERIALIZED (
    SELECT *, least(last_wanted, until_date) AS horizon FROM wanted WHERE status = 'ok'
),
numbered AS (
    SELECT
        rule_key,
        day AS occurrence_date,
        row_number() OVER (PARTITION BY rule_key ORDER BY day)::INTEGER AS occurrence_no
    FROM (${candidate_dates})
)
SELECT schedule_id, owner_id, market, kind, occurrence_no, occurrence_date
FROM numbered JOIN bounded USING (rule_key)
WHERE max_occurrences IS NULL OR occurrence_no <= max_occurrences
