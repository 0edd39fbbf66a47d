WITH wanted AS (
    SELECT *, (SELECT max(completed_at)::DATE FROM completions) AS last_wanted
    FROM (${resolved})
    WHERE schedule_id IN (SELECT schedule_id FROM completions WHERE completed_at IS NOT NULL)
),
answered AS (
    SELECT completion_id, c.schedule_id, completed_at, max(occurrence_date) AS due_date
    FROM completions AS c
    LEFT JOIN (${occurrences}) AS o ON o.schedule_id = c.schedule_id AND occurrence_date <= completed_at::DATE
    GROUP BY ALL
)
SELECT
    completion_id,
    schedule_id,
    due_date,
    (completed_at::DATE - due_date)::INTEGER AS days_late,
    CASE
        WHEN schedule_id IS NULL OR completed_at IS NULL THEN 'incomplete'
        WHEN schedule_id NOT IN (SELECT schedule_id FROM schedules) THEN 'unknown_schedule'
        WHEN due_date IS NULL THEN 'nothing_due'
        ELSE if(days_late = 0, 'on_time', 'late')
    END AS outcome
FROM answered
