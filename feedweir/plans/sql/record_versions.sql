-- uses: replaced, stored
SELECT id, (row_number() OVER w)::INT AS version, name, value, status, from_batch_id,
       lead(from_batch_id) OVER w AS to_batch_id, to_batch_id IS NULL AS is_current
FROM (SELECT id, name, value, status, NULL::BIGINT AS from_batch_id FROM stored
      UNION ALL
      SELECT id, name, value, status, batch_id FROM replaced WHERE content_changed)
WINDOW w AS (PARTITION BY id ORDER BY from_batch_id NULLS FIRST)
