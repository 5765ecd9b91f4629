-- uses: stored, feed_outcomes
SELECT * FROM (
    SELECT id, name, value, status, updated_at, is_open, NULL::BIGINT AS last_batch_id FROM stored
    UNION ALL
    SELECT id, name, value, status, updated_at, true, batch_id
    FROM feed_outcomes WHERE outcome = 'updated')
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, last_batch_id DESC NULLS LAST) = 1
