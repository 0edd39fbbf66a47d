WITH progress AS (
    SELECT schedule_id, max(completed_at)::DATE AS last_done
    FROM completions
    WHERE schedule_id IS NOT NULL AND completed_at IS NOT NULL
    GROUP BY schedule_id
),
wanted AS (
    SELECT *, (SELECT max(last_done) - 1 FROM progress) AS last_wanted
    FROM (${resolved}) SEMI JOIN progress USING (schedule_id)
)
SELECT schedule_id, last_done, min(occurrence_date) AS overdue_since, count(*)::INTEGER AS n_overdue
FROM (${occurrences}) JOIN progress USING (schedule_id)
WHERE occurrence_date > last_done
GROUP BY ALL
