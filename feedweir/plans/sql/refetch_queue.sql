-- uses: classify_responses
SELECT url, batch_id, source_id, failure_status, last_good_batch_id, count(*) OVER w AS failures
FROM (SELECT *, max(batch_id) FILTER (elements IS NOT NULL) OVER (PARTITION BY url)
                    AS last_good_batch_id
      FROM batches LEFT JOIN classify_responses USING (batch_id)
      WHERE kind = 'fetch' AND url IS NOT NULL)
WHERE last_good_batch_id IS NULL OR batch_id > last_good_batch_id
WINDOW w AS (PARTITION BY url) QUALIFY batch_id = max(batch_id) OVER w
