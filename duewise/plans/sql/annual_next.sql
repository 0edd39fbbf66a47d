SELECT schedule_id, start_date, day_of_month, derived_date FROM (${periodic_month_next}) WHERE step_months = 12
