-- uses: feed_cleaned
SELECT batch_id, pos, id, name, value, status, updated_at FROM feed_cleaned
