-- uses: direct_coerced
SELECT batch_id, pos, id, name, value, status,
       coalesce(date_trunc('millisecond', make_timestamp(epoch_us(updated_at))),
                TIMESTAMP '2025-01-01') AS updated_at
FROM direct_coerced
