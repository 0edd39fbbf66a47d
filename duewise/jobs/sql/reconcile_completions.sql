WITH wanted AS (
    SELECT *, DATE '2025-06-30' AS last_wanted
    FROM (${resolved})
    WHERE schedule_id IN (SELECT schedule_id FROM completions WHERE completed_at IS NOT NULL)
),
answers AS (
    SELECT stamped.schedule_id, due_date AS occurrence_date, completed_at
    FROM (${stream_completion_lateness}) AS stamped
    JOIN (SELECT DISTINCT * FROM completions) USING (completion_id)
),
reconciled AS (
    SELECT
        schedule_id,
        occurrence_date,
        count(completed_at) AS n_completions,
        min(completed_at) AS first_completed_at
    FROM (${occurrences}) LEFT JOIN answers USING (schedule_id, occurrence_date)
    WHERE occurrence_date >= DATE '2025-01-01'
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN n_completions = 0 THEN 'missed'
        WHEN first_completed_at::DATE = occurrence_date THEN 'on_time'
        ELSE 'late'
    END AS outcome,
    CASE WHEN n_completions > 0 THEN (
        SELECT count(DISTINCT business_date)::INTEGER FROM business_dates
        WHERE business_date > occurrence_date AND business_date <= first_completed_at::DATE
    ) END AS business_days_late
FROM reconciled
