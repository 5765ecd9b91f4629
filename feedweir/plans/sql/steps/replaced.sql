-- Each applied bulk update with the state before it.
-- uses: feed_outcomes, stored
SELECT * FROM (
    SELECT *, lag(batch_id) OVER w AS old_batch_id, lag(name) OVER w AS old_name,
           lag(value) OVER w AS old_value, lag(status) OVER w AS old_status,
           lag(updated_at) OVER w AS old_updated_at,
           name IS DISTINCT FROM old_name OR value IS DISTINCT FROM old_value
               OR status IS DISTINCT FROM old_status AS content_changed
    FROM (SELECT id, NULL::BIGINT AS batch_id, name, value, status, updated_at FROM stored
          UNION ALL
          SELECT id, batch_id, name, value, status, updated_at
          FROM feed_outcomes WHERE outcome = 'updated')
    WINDOW w AS (PARTITION BY id ORDER BY batch_id NULLS FIRST))
WHERE batch_id IS NOT NULL
