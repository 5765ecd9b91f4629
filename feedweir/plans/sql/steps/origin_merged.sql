-- The stored table after all passing batches.
-- uses: origin_outcomes, stored
SELECT * FROM (
    SELECT id, name, value, status, updated_at, is_open, NULL::BIGINT AS last_batch_id FROM stored
    UNION ALL
    SELECT id, name, value, status, updated_at, true, batch_id
    FROM origin_outcomes WHERE outcome = 'updated')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_batch_id DESC NULLS LAST) = 1
