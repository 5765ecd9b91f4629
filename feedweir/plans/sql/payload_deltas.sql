-- uses: polls, fetch_cleaned
WITH records AS (
    SELECT batch_id, id, {'name': name, 'value': value, 'status': status} AS content
    FROM fetch_cleaned WHERE valid QUALIFY pos = min(pos) OVER (PARTITION BY batch_id, id))
SELECT batch_id, id, previous_batch_id,
       CASE WHEN was IS NULL THEN 'added' WHEN content IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT batch_id, previous_batch_id, id, content FROM polls JOIN records USING (batch_id)
      WHERE previous_batch_id IS NOT NULL)
FULL JOIN (SELECT p.batch_id, previous_batch_id, id, content AS was
           FROM polls p JOIN records r ON r.batch_id = previous_batch_id)
USING (batch_id, previous_batch_id, id)
WHERE content IS DISTINCT FROM was
