-- uses: feed_merged, preview_sync_changes
SELECT id, last_batch_id AS batch_id, name, value, status, updated_at
FROM feed_merged SEMI JOIN preview_sync_changes USING (id)
