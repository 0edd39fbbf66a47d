SELECT recurrence_text, eff_month, eff_month_num FROM (${text_components})
