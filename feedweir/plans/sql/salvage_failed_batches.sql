-- uses: feed_staged, feed_tallies, stored
SELECT batch_id, fetched, rejected, count(*) FILTER (fate = 'unfit') AS unfit,
       count(*) FILTER (fate = 'not_open') AS not_open,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'applied') AS applied
FROM (SELECT batch_id, CASE
          WHEN stage_error IS NOT NULL THEN 'unfit'
          WHEN id NOT IN (SELECT id FROM stored WHERE is_open) THEN 'not_open'
          WHEN batch_id < max(batch_id) FILTER (stage_error IS NULL) OVER (PARTITION BY id)
              THEN 'superseded'
          ELSE 'applied' END AS fate
      FROM feed_staged)
JOIN feed_tallies t USING (batch_id) WHERE t.unfit GROUP BY batch_id, fetched, rejected
