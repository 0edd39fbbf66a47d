SELECT
    * REPLACE (
        CASE
            WHEN regexp_full_match(start_date, ' *\d{4}-\d\d-\d\d *') AND NOT contains(start_date, '0000')
            THEN try_cast(trim(start_date, ' ') AS DATE)
        END AS start_date
    ),
    start_date AS raw_start_date,
    ${folded_text} AS t
FROM schedules
