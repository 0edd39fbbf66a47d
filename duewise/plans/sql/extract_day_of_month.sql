SELECT recurrence_text, day_num FROM (${text_components})
