WITH wanted AS (SELECT *, DATE '2025-06-30' AS last_wanted FROM (${resolved}))
SELECT DATE '2025-06-30' AS run_date, schedule_id, owner_id, occurrence_date, occurrence_no
FROM (${occurrences})
WHERE occurrence_date = DATE '2025-06-30'
    OR occurrence_date > (SELECT max(business_date) FROM business_dates WHERE business_date < DATE '2025-06-30')
