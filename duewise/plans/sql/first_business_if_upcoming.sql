SELECT id, effective_date, if(this_month >= effective_date, this_month, NULL) AS derived_date
FROM (${month_openings})
