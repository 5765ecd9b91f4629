-- uses: stored, feed_outcomes, calls
SELECT id, last_refreshed_at,
       (DATE '2025-01-01' - coalesce(last_refreshed_at, updated_at)::DATE)::INT AS idle_days
FROM stored LEFT JOIN (SELECT id, max(requested_at) AS last_refreshed_at
                       FROM feed_outcomes JOIN calls USING (batch_id) GROUP BY id) USING (id)
WHERE is_open AND (last_refreshed_at IS NULL OR last_refreshed_at < TIMESTAMP '2024-12-18')
