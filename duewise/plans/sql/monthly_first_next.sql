SELECT *, last_day(effective_date - 1) + 1 AS derived_date FROM effective_dates
