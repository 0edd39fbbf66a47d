SELECT recurrence_text, effective_date FROM (${text_components})
