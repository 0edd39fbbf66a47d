WITH split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1) AS written
    FROM export_lines
    WHERE line_no <> 1 AND raw_line <> ''
),
unquoted AS (
    SELECT
        *,
        CASE WHEN len(written) = 4 AND array_to_string(written, ',') = raw_line THEN [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN written
        ] END AS fields
    FROM split
),
schedules AS (
    SELECT *, fields[1] AS task_ref, fields[2] AS frequency, fields[3] AS recurrence_text, fields[4] AS start_date
    FROM unquoted
)
SELECT
    file_name,
    line_no,
    task_ref,
    frequency,
    recurrence_text,
    start_date,
    CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN task_ref IS NULL THEN 'missing_ref'
        WHEN raw_start_date IS NOT NULL AND start_date IS NULL THEN 'bad_start_date'
        ELSE 'accepted'
    END AS outcome
FROM (${typed_schedules})
