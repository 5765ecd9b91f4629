-- The stored table, with times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM target_records
