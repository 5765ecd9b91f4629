-- uses: feed_merged
SELECT id, name, value, status, updated_at, is_open FROM feed_merged
