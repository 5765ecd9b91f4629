-- uses: feed_cleaned, feed_staged
SELECT lost.batch_id, lost.id, rejected, found.batch_id AS recovered_batch_id,
       (epoch_us(found.received_at) - epoch_us(since)) / 1e6 AS wait_seconds
FROM (SELECT batch_id, id, count(*) AS rejected, min(received_at) AS since
      FROM feed_cleaned WHERE id IS NOT NULL GROUP BY batch_id, id HAVING NOT bool_or(valid)) lost
ASOF LEFT JOIN feed_staged found ON found.id = lost.id AND lost.batch_id < found.batch_id
