-- uses: fetch_merged
SELECT id, name, value, status, updated_at, is_open, last_batch_id FROM fetch_merged
