-- uses: feed_cleaned
SELECT id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS sent,
       count(DISTINCT batch_id) AS batch_count
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY id ORDER BY received_at) AS burst
      FROM (SELECT id, batch_id, received_at, received_at - INTERVAL 1 HOUR
                       > lag(received_at) OVER (PARTITION BY id ORDER BY received_at) AS is_break
            FROM feed_cleaned WHERE id IS NOT NULL))
GROUP BY id, burst HAVING batch_count >= 3
