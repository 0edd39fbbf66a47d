SELECT DISTINCT business_date AS day FROM business_dates WHERE business_date IS NOT NULL
