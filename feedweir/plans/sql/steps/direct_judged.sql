-- Direct records in the staging types, each with the failure of its call, if any.
-- uses: coerce_records, first_violation
SELECT s.*, coalesce(v.failure_message, if(
           bool_or(value IS NULL
               OR length(regexp_replace(name, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 255
               OR length(regexp_replace(status, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 50)
               OVER (PARTITION BY batch_id),
           'Failed to update records', NULL)) AS failure_message
FROM (SELECT * REPLACE (try_cast(round(try_cast(value::VARCHAR AS DECIMAL(38,20)), 2)::VARCHAR
                                 AS DECIMAL(10,2)) AS value)
      FROM coerce_records) s
LEFT JOIN first_violation v USING (batch_id)
