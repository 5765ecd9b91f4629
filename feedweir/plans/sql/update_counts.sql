-- uses: feed_tallies
SELECT batch_id, coalesce(updated, 0) AS updated, coalesce(closed + missing, 0) AS skipped,
       coalesce(closed, 0) AS closed, coalesce(missing, 0) AS missing
FROM feed_tallies FULL JOIN (SELECT batch_id FROM batches WHERE kind = 'feed') USING (batch_id)
WHERE unfit IS NOT TRUE
