-- uses: fetch_merged
SELECT id, name, value, status, updated_at, last_batch_id
FROM fetch_merged WHERE last_batch_id IS NOT NULL
