-- uses: calls, feed_cleaned, fetch_cleaned, coerce_records, verify_database_objects, sync_all_batches
WITH deliveries AS (
    SELECT 'feed' AS kind, batch_id, id, bool_or(valid) AS valid FROM feed_cleaned GROUP BY ALL
    UNION ALL
    SELECT 'fetch', batch_id, id, bool_or(valid) FROM fetch_cleaned GROUP BY ALL
    UNION ALL
    SELECT DISTINCT 'direct', batch_id, id, true FROM coerce_records)
SELECT id, batch_id, kind, source_id,
       CASE WHEN kind = 'fetch' AND len(issues) > 0 THEN 'blocked'
            WHEN NOT valid THEN 'rejected' ELSE 'batch_failed' END AS cause,
       last_batch_id AS applied_batch_id,
       count(*) OVER record AS missed, min(requested_at) OVER record AS missed_since
FROM deliveries JOIN calls USING (batch_id, kind) JOIN sync_all_batches USING (id)
LEFT JOIN verify_database_objects USING (contract_id)
WHERE is_open AND (last_batch_id IS NULL OR batch_id > last_batch_id)
WINDOW record AS (PARTITION BY id)
QUALIFY batch_id = max(batch_id) OVER record
