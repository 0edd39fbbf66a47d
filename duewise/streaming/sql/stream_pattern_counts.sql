SELECT
    date_trunc('hour', changed_at) AS hour_start,
    ${pattern_of_text} AS pattern_type,
    count(*) AS n_changes,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT *, ${folded_text} AS t FROM schedule_changes WHERE NOT is_delete)
GROUP BY ALL
