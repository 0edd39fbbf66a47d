SELECT recurrence_text, pattern_type FROM (${text_components})
