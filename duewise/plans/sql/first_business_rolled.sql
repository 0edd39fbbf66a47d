SELECT id, effective_date, if(this_month >= effective_date, this_month, next_month) AS final_derived_date
FROM (${month_openings})
