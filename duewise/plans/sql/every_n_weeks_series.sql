WITH weekly AS (
    SELECT DISTINCT
        recurrence_text, effective_date, weekday_iso,
        try_cast(regexp_extract(t, 'every (\d+) weeks', 1) AS INTEGER) AS every_n
    FROM (${text_components})
    WHERE every_n BETWEEN 1 AND 9999
),
days AS (SELECT *, unnest(range(366))::INTEGER AS k FROM weekly)
SELECT
    recurrence_text,
    every_n,
    row_number() OVER (PARTITION BY recurrence_text ORDER BY k)::INTEGER AS occurrence_no,
    effective_date + k AS occurrence_date
FROM days
WHERE isodow(effective_date + k) = weekday_iso AND k // 7 % every_n = 0
