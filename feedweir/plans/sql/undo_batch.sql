-- uses: replaced, feed_rows
SELECT id, old_name AS name, old_value AS value, old_status AS status, old_updated_at AS updated_at,
       old_batch_id AS restored_from
FROM (SELECT * FROM replaced QUALIFY batch_id = max(batch_id) OVER (PARTITION BY id))
WHERE batch_id = (SELECT batch_id FROM feed_rows GROUP BY batch_id
                  ORDER BY count(*) DESC, batch_id LIMIT 1)
