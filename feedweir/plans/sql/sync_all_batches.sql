-- uses: stored, feed_outcomes, fetch_outcomes, direct_judged, verify_database_objects
WITH offered AS (
    SELECT 'feed' AS kind, batch_id, id, name, value, status, updated_at FROM feed_outcomes
    UNION ALL
    SELECT 'fetch', batch_id, id, name, value, status, updated_at FROM fetch_outcomes
    UNION ALL
    SELECT 'direct', batch_id, id, name, value, status, updated_at
    FROM direct_judged WHERE failure_message IS NULL)
SELECT * FROM (
    SELECT id, name, value, status, updated_at, is_open, NULL::BIGINT AS last_batch_id FROM stored
    UNION ALL
    SELECT id, name, value, status, updated_at, true, batch_id
    FROM offered JOIN batches USING (batch_id, kind)
    LEFT JOIN verify_database_objects USING (contract_id)
    WHERE id IN (SELECT id FROM stored WHERE is_open)
      AND (kind = 'fetch' AND len(issues) > 0) IS NOT TRUE)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_batch_id DESC NULLS LAST) = 1
