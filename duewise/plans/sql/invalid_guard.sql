SELECT recurrence_text, day_num, eff_day, eff_month_num, eff_year, derived_date FROM (${monthly_texts})
