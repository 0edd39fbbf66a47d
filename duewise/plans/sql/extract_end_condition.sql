SELECT recurrence_text, end_condition FROM (${text_components})
