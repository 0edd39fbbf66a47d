SELECT
    market,
    year(day)::INTEGER AS year,
    month(day)::INTEGER AS month,
    min(day) AS first_business_date,
    max(day) AS last_business_date,
    count(*)::INTEGER AS n_open_days
FROM (${market_days})
GROUP BY ALL
