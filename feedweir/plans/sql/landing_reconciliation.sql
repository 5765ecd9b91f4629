WITH copies AS (
    SELECT batch_id, 'fetch' AS home, count(*) AS times FROM responses GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'feed', count(*) FROM feed GROUP BY batch_id, pos
    UNION ALL
    SELECT batch_id, 'direct', count(*) FROM direct_records GROUP BY batch_id, pos)
SELECT batch_id, kind, coalesce(sum(times), 0)::BIGINT AS landed,
       coalesce(sum(times - 1), 0)::BIGINT AS repeats,
       CASE WHEN kind IS NULL THEN 'unlogged' WHEN landed = 0 THEN 'nothing_landed'
            WHEN bool_or(home <> kind) THEN 'wrong_table' WHEN repeats > 0 THEN 'redelivered'
            ELSE 'ok' END AS finding
FROM batches FULL JOIN copies USING (batch_id) GROUP BY batch_id, kind
