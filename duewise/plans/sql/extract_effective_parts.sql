SELECT recurrence_text, eff_day, eff_month, eff_year, effective_date FROM (${text_components})
