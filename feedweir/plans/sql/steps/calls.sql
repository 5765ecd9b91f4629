-- The call log, with times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at),
       make_timestamp(epoch_us(requested_at))::DATE AS day
FROM batches
