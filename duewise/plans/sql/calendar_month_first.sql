SELECT min(day) AS first_business_date, year(day)::INTEGER AS year, month(day)::INTEGER AS month
FROM (${house_days})
GROUP BY ALL
