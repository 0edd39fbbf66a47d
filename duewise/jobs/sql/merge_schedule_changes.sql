SELECT * EXCLUDE (is_delete)
FROM (${versions})
QUALIFY NOT is_delete
    AND row_number() OVER (PARTITION BY schedule_id ORDER BY version_at DESC, change_id DESC NULLS LAST) = 1
