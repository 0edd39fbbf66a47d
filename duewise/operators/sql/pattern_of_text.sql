CASE
    WHEN contains(t, 'every business day') THEN 'daily_business'
    WHEN contains(t, 'every day') THEN 'daily'
    WHEN regexp_matches(t, 'every \d+ weeks') THEN 'biweekly'
    WHEN contains(t, 'first business day') THEN 'first_business'
    WHEN contains(t, 'last business day') THEN 'last_business'
    WHEN regexp_matches(t, 'day \d+ of every') THEN 'monthly_fixed'
    WHEN contains(t, 'first of every') THEN 'monthly_first'
    ELSE 'unknown'
END
