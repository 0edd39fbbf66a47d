SELECT recurrence_text, weekday_name, weekday_sunday FROM (${text_components})
