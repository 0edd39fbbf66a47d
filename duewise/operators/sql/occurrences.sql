-- The occurrences of each ok row of `wanted` up to its `last_wanted` date, on the house calendar.
WITH open_days AS (SELECT 'house' AS calendar, day FROM (${house_days}))
SELECT * FROM (${numbered_candidates})
