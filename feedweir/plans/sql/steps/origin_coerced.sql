-- Rows read strictly, each with the first rule it breaks.
-- uses: origin_rows, white_space
WITH prefixes AS (
    SELECT *, id AS raw_id,
           regexp_extract(trim(id, (FROM white_space)), '^\+?(0[xX][0-9a-fA-F]*|[0-9]+)', 1) AS digits
    FROM origin_rows),
coerced AS (
    SELECT * REPLACE (
        nullif(try_cast(try_cast(lower(digits) AS BIGINT) AS INT), 0)::BIGINT AS id,
        coalesce(trim(name, (FROM white_space)), '') AS name,
        if(coalesce(value, '') = '', 0, try_cast(regexp_extract(trim(value, (FROM white_space)),
            '^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)') AS DOUBLE)) AS value,
        coalesce(trim(status, (FROM white_space)), '') AS status)
    FROM prefixes)
SELECT *, CASE WHEN id IS NULL THEN 'Invalid ID: ' || coalesce(raw_id, 'undefined')
               WHEN name = '' THEN 'Empty name for record ID: ' || id
               WHEN value IS NULL THEN 'Invalid value for record ID: ' || id
               WHEN status = '' THEN 'Empty status for record ID: ' || id END AS reason
FROM coerced
