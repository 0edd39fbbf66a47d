CASE
    WHEN regexp_matches(clause, '^\d\d?.[a-z]+.0000') THEN NULL
    WHEN regexp_full_match(clause, '\d\d?-[a-z]{3}-\d\d')
        THEN try_strptime(clause[:-3] || '20' || clause[-2:], '%d-%b-%Y')
    WHEN regexp_full_match(clause, '\d\d?(-[a-z]{3}-| [a-z]+ )\d{4}')
        THEN try_strptime(clause, ['%d-%b-%Y', '%d %b %Y', '%d %B %Y'])
END::DATE
