-- uses: calls, answers
SELECT batch_id, source_id, requested_at, received_at,
       if(received_at IS NULL, 'unanswered', 'late') AS state
FROM calls LEFT JOIN answers USING (batch_id)
WHERE kind = 'fetch' AND (received_at IS NULL OR received_at > requested_at + INTERVAL 30 SECONDS)
