SELECT recurrence_text, weekday_name FROM (${text_components})
