-- uses: feed_outcomes
SELECT id, outcome, count(*) OVER w AS times_sent, min(batch_id) OVER w AS first_batch_id,
       batch_id AS last_batch_id, name, value, status, updated_at
FROM feed_outcomes WHERE outcome <> 'updated'
WINDOW w AS (PARTITION BY id) QUALIFY batch_id = max(batch_id) OVER w
