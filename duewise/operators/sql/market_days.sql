SELECT DISTINCT market, day FROM (${listed_market_days})
