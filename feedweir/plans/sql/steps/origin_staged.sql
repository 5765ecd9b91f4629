-- The first valid row for each id in each batch, numbered and in the staging types.
-- uses: origin_cleaned
SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY pos) - 1 AS accepted_index,
       CASE WHEN value IS NULL THEN 'value'
            WHEN length(regexp_replace(status, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 50 THEN 'status'
            WHEN updated_at IS NULL THEN 'updated_at' END AS stage_error
FROM (SELECT * REPLACE (try_cast(round(try_cast(value::VARCHAR AS DECIMAL(38,20)), 2)::VARCHAR
                                 AS DECIMAL(10,2)) AS value)
      FROM origin_cleaned WHERE valid
      QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY pos) = 1)
