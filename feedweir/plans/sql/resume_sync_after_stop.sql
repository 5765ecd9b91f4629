-- uses: feed_rows, sync_feed_records, feed_merged
SELECT batch_id, in_first_run, fetched, updated, skipped, failure_status,
       (SELECT count(*) FROM feed_merged WHERE last_batch_id = batch_id) AS surviving
FROM (SELECT batch_id, max(received_at) < TIMESTAMP '2024-12-15' AS in_first_run
      FROM feed_rows GROUP BY batch_id)
JOIN sync_feed_records USING (batch_id)
