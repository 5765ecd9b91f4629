-- uses: sourced_reasons, feed_rows, calls
SELECT source_id, day, reason, count(*) AS rejected, count(DISTINCT batch_id) AS batches_hit,
       count(*) / any_value(sent) AS share
FROM sourced_reasons
JOIN (SELECT source_id, day, count(*) AS sent FROM feed_rows JOIN calls USING (batch_id) GROUP BY ALL)
USING (source_id, day)
GROUP BY source_id, day, reason
