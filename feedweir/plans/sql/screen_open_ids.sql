-- uses: feed_cleaned
SELECT batch_id, pos, id FROM feed_cleaned WHERE id IN (SELECT id FROM target_records WHERE is_open)
