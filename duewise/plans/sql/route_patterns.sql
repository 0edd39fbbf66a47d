SELECT * FROM (${classify_text}) WHERE pattern_type NOT IN ('monthly_first', 'unknown')
