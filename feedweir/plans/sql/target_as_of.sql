-- uses: stored, feed_outcomes, calls
SELECT * FROM (
    SELECT id, name, value, status, updated_at, is_open, NULL::BIGINT AS last_batch_id FROM stored
    UNION ALL
    SELECT id, name, value, status, updated_at, true, batch_id
    FROM feed_outcomes JOIN calls USING (batch_id)
    WHERE outcome = 'updated' AND requested_at < TIMESTAMP '2024-12-18')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_batch_id DESC NULLS LAST) = 1
