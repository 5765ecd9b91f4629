-- uses: replaced
SELECT id, batch_id, old_batch_id AS replaced_batch_id, old_updated_at AS replaced_at, updated_at,
       content_changed
FROM replaced WHERE updated_at < old_updated_at
