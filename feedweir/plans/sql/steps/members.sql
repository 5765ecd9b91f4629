-- The keys of each object element; of a repeated key, the last.
-- uses: items
SELECT batch_id, pos, key, member ->> '$' AS text,
       CASE coalesce(json_type(member), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
FROM (SELECT batch_id, pos, unnest(json_keys(item)) AS key,
             unnest(json_extract(item, '$.*')) AS member,
             generate_subscripts(json_keys(item), 1) AS place
      FROM items WHERE json_type(item) = 'OBJECT')
QUALIFY place = max(place) OVER (PARTITION BY batch_id, pos, key)
