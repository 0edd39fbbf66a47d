SELECT
    recurrence_text, day_num, eff_day, eff_month_num, eff_year, effective_date,
    end_condition, weekday_name, weekday_iso, weekday_sunday
FROM (${text_components})
