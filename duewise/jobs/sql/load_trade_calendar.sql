SELECT market, day AS trade_date, count(*) AS n_listed FROM (${listed_market_days}) GROUP BY ALL
