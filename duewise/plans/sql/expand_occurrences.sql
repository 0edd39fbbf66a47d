WITH wanted AS (SELECT *, effective_date + 365 AS last_wanted FROM (${resolved}))
SELECT schedule_id, kind, occurrence_no, occurrence_date FROM (${occurrences})
