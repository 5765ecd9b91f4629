-- uses: feed_rows, feed_staged, feed_tallies
SELECT batch_id, fetched, count(s.id) AS accepted, count(stage_error) AS unfit, updated, last_received_at
FROM feed_tallies
JOIN (SELECT batch_id, max(received_at) AS last_received_at FROM feed_rows GROUP BY batch_id)
USING (batch_id)
LEFT JOIN feed_staged s USING (batch_id) GROUP BY ALL
