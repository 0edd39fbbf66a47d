WITH dated AS (
    SELECT
        recurrence_text,
        pattern_type,
        effective_date,
        CASE pattern_type
            WHEN 'daily' THEN effective_date
            WHEN 'monthly_fixed' THEN derived_date
            WHEN 'biweekly' THEN (
                SELECT min(effective_date + k::INTEGER) FROM range(7) AS offsets (k)
                WHERE isodow(effective_date + k::INTEGER) = weekday_iso
            )
            WHEN 'daily_business' THEN (
                SELECT min(business_date) FROM business_dates WHERE business_date >= effective_date
            )
            WHEN 'first_business' THEN (
                SELECT min(business_date) FROM business_dates
                WHERE last_day(business_date) = last_day(effective_date)
            )
            WHEN 'last_business' THEN (
                SELECT max(business_date) FROM business_dates
                WHERE last_day(business_date) = last_day(effective_date)
            )
        END AS derived_date
    FROM (${monthly_texts})
)
SELECT *, strftime(derived_date, '%d-%m-%Y') AS derived_date_text
FROM (
    SELECT * FROM dated WHERE pattern_type IN ('daily', 'monthly_fixed')
    UNION ALL
    SELECT DISTINCT * FROM dated
    WHERE pattern_type NOT IN ('daily', 'monthly_fixed') AND derived_date IS NOT NULL
)
