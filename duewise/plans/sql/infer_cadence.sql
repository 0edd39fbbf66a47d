WITH gaps AS (
    SELECT schedule_id, day - lag(day) OVER (PARTITION BY schedule_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT schedule_id, completed_at::DATE AS day FROM completions WHERE completed_at IS NOT NULL)
),
rhythms AS (
    SELECT schedule_id, count(*)::INTEGER AS n_dates, median(gap) AS median_gap
    FROM gaps
    GROUP BY schedule_id
    HAVING count(*) >= 3
),
lengths (name, days) AS (
    VALUES
        ('Daily', 1), ('Weekly', 7), ('Every other Week', 14), ('Monthly', 30),
        ('Quarterly', 91), ('Every 6 Months', 182), ('Annually', 365)
),
inferred AS (
    SELECT *, (SELECT name FROM lengths ORDER BY abs(days - median_gap), days LIMIT 1) AS inferred_frequency
    FROM rhythms
)
SELECT inferred.*, frequency, inferred_frequency IS NOT DISTINCT FROM frequency AS agrees
FROM inferred JOIN schedules USING (schedule_id)
