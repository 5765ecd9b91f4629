-- The usable responses of each url, with the one before.
-- uses: classify_responses, answers
SELECT batch_id, url, body, lag(body) OVER w AS previous_body, lag(batch_id) OVER w AS previous_batch_id
FROM batches JOIN classify_responses USING (batch_id) JOIN answers USING (batch_id)
WHERE url IS NOT NULL AND failure_status IS NULL
WINDOW w AS (PARTITION BY url ORDER BY batch_id)
