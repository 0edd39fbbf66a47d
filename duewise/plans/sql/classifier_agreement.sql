SELECT
    ${pattern_of_text} AS text_pattern,
    coalesce(pattern_type, 'none') AS label_pattern,
    count(*) AS n_schedules,
    count(*) / sum(count(*)) OVER (PARTITION BY text_pattern) AS share_of_text_pattern,
    min(schedule_id) AS example_id
FROM (SELECT *, ${folded_text} AS t FROM (${classify_frequency}))
GROUP BY text_pattern, label_pattern
