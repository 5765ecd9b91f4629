-- uses: feed_staged
SELECT batch_id, pos, id, name, accepted_index FROM feed_staged
