SELECT schedule_id, start_date, min(business_date) AS derived_date
FROM (${typed_schedules}) JOIN business_dates ON business_date >= start_date
GROUP BY ALL
