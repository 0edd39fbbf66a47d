SELECT
    schedule_id,
    change_id,
    changed_at,
    count(*) OVER (PARTITION BY schedule_id) AS n_changes,
    if(is_delete, 'deleted', status) AS status,
    if(is_delete, NULL, derived_date) AS derived_date
FROM (${resolved_changes})
QUALIFY row_number() OVER (PARTITION BY schedule_id ORDER BY changed_at DESC, change_id DESC) = 1
