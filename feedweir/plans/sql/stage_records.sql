-- uses: feed_staged
SELECT batch_id, pos, id::INT AS id, name, value, status, updated_at, stage_error FROM feed_staged
