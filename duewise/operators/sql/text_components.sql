WITH folded AS (
    SELECT
        recurrence_text,
        ${folded_text} AS t,
        regexp_extract(t, 'effective (\d\d)-([a-z]{3})-(\d{4}|\d\d)', ['d', 'm', 'y']) AS stamp
    FROM recurrence_texts
)
SELECT
    recurrence_text,
    t,
    ${pattern_of_text} AS pattern_type,
    try_cast(regexp_extract(t, 'day (\d+) of every', 1) AS INTEGER) AS day_num,
    try_cast(stamp.d AS INTEGER) AS eff_day,
    nullif(stamp.m, '') AS eff_month,
    month(try_strptime(eff_month, '%b'))::INTEGER AS eff_month_num,
    try_cast(stamp.y AS INTEGER) + if(length(stamp.y) = 2, 2000, 0) AS eff_year,
    try(make_date(nullif(eff_year, 0), eff_month_num, eff_day)) AS effective_date,
    coalesce(
        nullif(regexp_extract(t, 'until (\d\d-[a-z]{3}-(\d{4}|\d\d))', 1), ''),
        nullif(regexp_extract(t, 'for (\d+) occurrences', 1), '')
    ) AS end_condition,
    ${weekday_of_text} AS weekday_name,
    list_position(${weekday_names}, weekday_name) AS weekday_iso,
    if(weekday_iso = 7, 1, weekday_iso + 1) AS weekday_sunday
FROM folded
