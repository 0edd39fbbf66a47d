SELECT recurrence_text, weekday_name, weekday_iso FROM (${text_components})
