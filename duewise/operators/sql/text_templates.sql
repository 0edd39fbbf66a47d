SELECT
    recurrence_text,
    pattern_type,
    trim(regexp_replace(split_part(t, ' effective ', 1), '\d+', '#', 'g'), ' ') AS template
FROM (${text_components})
WHERE recurrence_text IS NOT NULL
