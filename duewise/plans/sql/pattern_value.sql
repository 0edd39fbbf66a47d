SELECT schedule_id, pattern_type, pattern_value FROM (${classify_frequency})
