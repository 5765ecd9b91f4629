-- uses: feed_outcomes
SELECT batch_id, pos, id, outcome FROM feed_outcomes
