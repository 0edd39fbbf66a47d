SELECT recurrence_text, effective_date, day_num, same_month_date < effective_date AS needs_next_month
FROM (${month_day_clamped})
