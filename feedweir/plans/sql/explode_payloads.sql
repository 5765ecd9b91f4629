-- uses: classify_responses, items, members
WITH texts AS (
    SELECT batch_id, pos, key, CASE
        WHEN key = 'id' AND kind = 'null' THEN 'null'
        WHEN key = 'value' AND kind = 'boolean' THEN if(text = 'true', '1', '0')
        WHEN key = 'lastModified' AND (text = '' OR (kind = 'boolean' AND text = 'false')) THEN NULL
        WHEN key = 'lastModified' AND kind = 'number'
            THEN strftime(epoch_ms(trunc(nullif(text::DOUBLE, 0))::BIGINT), '%Y-%m-%dT%H:%M:%S.%gZ')
        WHEN kind = 'number' THEN regexp_replace((text::DOUBLE + 0)::VARCHAR, '\.0$', '')
        ELSE text END AS text
    FROM members)
SELECT batch_id, pos,
       max(text) FILTER (key = 'id') AS id,
       max(text) FILTER (key = 'name') AS name,
       max(text) FILTER (key = 'value') AS value,
       max(text) FILTER (key = 'status') AS status,
       max(text) FILTER (key = 'lastModified') AS last_modified
FROM items LEFT JOIN texts USING (batch_id, pos)
WHERE batch_id IN (SELECT batch_id FROM classify_responses WHERE failure_status IS NULL)
GROUP BY batch_id, pos
