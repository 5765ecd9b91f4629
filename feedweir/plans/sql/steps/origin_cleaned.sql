-- Rows cleaned leniently, with their raw fields and whether they are valid.
-- uses: origin_rows, white_space
WITH texts AS (
    SELECT batch_id, pos, received_at, id AS raw_id, value AS raw_value,
           trim(id, (FROM white_space)) AS id_text,
           coalesce(trim(name, (FROM white_space)), '') AS name,
           trim(value, (FROM white_space)) AS value_text,
           coalesce(trim(status, (FROM white_space)), '') AS status_text,
           coalesce(last_modified, '') = '' AS time_absent,
           regexp_extract(last_modified,
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'h', 'm', 's', 'fraction', 'sign', 'zh', 'zm']) AS t
    FROM origin_rows),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(id_text, '[0-9]+')
               THEN nullif(try_cast(id_text AS INT), 0)::BIGINT END AS id,
           CASE WHEN regexp_full_match(value_text, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)')
                    THEN try_cast(value_text AS DOUBLE)
                WHEN regexp_full_match(lower(value_text), '0(x[0-9a-f]+|o[0-7]+|b[01]+)')
                    THEN list_sum(list_transform(range(3, length(value_text) + 1), lambda i:
                        (instr('0123456789abcdef', lower(value_text[i])) - 1)
                        * pow(CASE lower(value_text[2]) WHEN 'x' THEN 16 WHEN 'o' THEN 8 ELSE 2 END,
                              length(value_text) - i))) END AS number,
           try_cast(t.day AS DATE)::TIMESTAMP
               + to_minutes(60 * ('0' || t.h)::INT + ('0' || t.m)::INT)
               + to_milliseconds(1000 * ('0' || t.s)::INT + rpad(t.fraction, 3, '0')::INT)
               - to_minutes((t.sign || '1')::INT * (60 * ('0' || t.zh)::INT + ('0' || t.zm)::INT))
               AS own_time,
           length(regexp_replace(name, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS name_units
    FROM texts)
SELECT * EXCLUDE (t),
       coalesce(nullif(number, 0), 0) AS value,
       if(status_text = '', 'Unknown', status_text) AS status,
       if(time_absent, TIMESTAMP '2025-01-01', own_time) AS updated_at,
       id IS NOT NULL AND name_units BETWEEN 1 AND 255 AS valid,
       list_filter([if(id IS NULL, 'Invalid or missing ID', NULL),
                    if(name = '', 'Name is required', NULL),
                    if(name_units > 255, 'Name exceeds maximum length (255 characters)', NULL)],
                   lambda reason: reason IS NOT NULL) AS faults
FROM parsed
