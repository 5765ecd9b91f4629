SELECT count(*) AS total FROM target_records WHERE is_open
