SELECT schedule_id, start_date, derived_date FROM (${periodic_month_next}) WHERE step_months IS NULL
