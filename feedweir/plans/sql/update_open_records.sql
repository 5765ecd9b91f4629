-- uses: direct_judged, stored
SELECT batch_id,
       if(failure_message IS NULL, count(*) FILTER (t.is_open), NULL) AS updated,
       if(failure_message IS NULL, count(pos) FILTER (t.is_open IS NOT TRUE), NULL) AS skipped,
       if(failure_message IS NULL, NULL, 500) AS failure_status, failure_message
FROM direct_judged d
FULL JOIN (SELECT batch_id FROM batches WHERE kind = 'direct') USING (batch_id)
LEFT JOIN stored t ON t.id = d.id
GROUP BY batch_id, failure_message
