-- uses: stored, feed_merged
SELECT id, field, old_text, new_text, batch_id FROM (
    SELECT id, n.last_batch_id AS batch_id, unnest(['name', 'value', 'status', 'updated_at']) AS field,
           unnest([o.name, o.value::VARCHAR, o.status,
                   strftime(o.updated_at, '%Y-%m-%dT%H:%M:%S.%gZ')]) AS old_text,
           unnest([n.name, n.value::VARCHAR, n.status,
                   strftime(n.updated_at, '%Y-%m-%dT%H:%M:%S.%gZ')]) AS new_text,
           o.updated_at <> n.updated_at AS time_moved
    FROM stored o JOIN feed_merged n USING (id))
WHERE old_text IS DISTINCT FROM new_text OR (field = 'updated_at' AND time_moved)
