-- uses: feed_tallies
SELECT batch_id, if(unfit, NULL, coalesce(t.fetched, 0)) AS fetched,
       if(unfit, NULL, coalesce(t.updated, 0)) AS updated,
       if(unfit, NULL, coalesce(t.fetched - t.updated, 0)) AS skipped,
       if(unfit, NULL, coalesce(errors, [])) AS errors, if(unfit, 500, NULL) AS failure_status,
       if(unfit, 'Failed to fetch and update records', NULL) AS failure_message
FROM feed_tallies t FULL JOIN (SELECT batch_id FROM batches WHERE kind = 'feed') USING (batch_id)
