-- uses: polls
SELECT batch_id, url, min(batch_id) OVER w AS since_batch_id, row_number() OVER w - 1 AS repeat_number,
       strlen(body) AS body_bytes
FROM (SELECT *, count(*) FILTER (body IS DISTINCT FROM previous_body)
                    OVER (PARTITION BY url ORDER BY batch_id) AS run
      FROM polls)
WINDOW w AS (PARTITION BY url, run ORDER BY batch_id) QUALIFY repeat_number > 0
