SELECT market, day AS trade_date FROM (${market_days})
