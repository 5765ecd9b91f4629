-- uses: calls, classify_responses
SELECT source_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS failures, count(*) FILTER (failure_status = 408) AS timeouts,
       first(requested_at ORDER BY batch_id) AS started_at,
       last(next_at ORDER BY batch_id) AS recovered_at
FROM (SELECT *, count(elements) OVER w AS successes, lead(requested_at) OVER w AS next_at
      FROM calls LEFT JOIN classify_responses USING (batch_id) WHERE kind = 'fetch'
      WINDOW w AS (PARTITION BY source_id ORDER BY batch_id))
WHERE elements IS NULL GROUP BY source_id, successes HAVING failures > 1
