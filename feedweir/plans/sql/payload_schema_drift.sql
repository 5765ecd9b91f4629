-- uses: members, calls
SELECT source_id, key AS field, m.kind AS json_type, count(*) AS elements,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen,
       (key IN ('id', 'value') AND m.kind = 'number')
           OR (key IN ('name', 'status', 'lastModified') AND m.kind = 'string') AS expected
FROM members m JOIN calls USING (batch_id) GROUP BY source_id, key, m.kind
