-- More days than ever lie between two occurrences of a rule.
CASE
    WHEN kind IN ('one_time', 'daily') THEN 1
    WHEN kind = 'weekly' THEN 7 * every_n
    WHEN kind = 'monthly_day' THEN 31 * every_n + 3
END
