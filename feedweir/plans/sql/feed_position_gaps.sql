SELECT batch_id, expected AS first_missing, pos - 1 AS last_missing, pos - expected AS missing
FROM (SELECT batch_id, pos, lag(pos, 1, -1) OVER (PARTITION BY batch_id ORDER BY pos) + 1 AS expected
      FROM feed WHERE pos >= 0)
WHERE pos > expected
