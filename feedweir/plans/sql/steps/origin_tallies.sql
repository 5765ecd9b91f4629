-- Per batch with rows, its counts, its first reject lines and whether it fails staging.
-- uses: origin_rows, origin_staged, origin_rejects, origin_outcomes
SELECT batch_id, fetched, coalesce(rejected, 0) AS rejected, coalesce(updated, 0) AS updated,
       coalesce(closed, 0) AS closed, coalesce(missing, 0) AS missing, coalesce(errors, []) AS errors,
       batch_id IN (SELECT batch_id FROM origin_staged WHERE stage_error IS NOT NULL) AS unfit
FROM (SELECT batch_id, count(*) AS fetched FROM origin_rows GROUP BY batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS rejected, list(message ORDER BY pos)[1:1000] AS errors
           FROM origin_rejects GROUP BY batch_id) USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) FILTER (outcome = 'updated') AS updated,
                  count(*) FILTER (outcome = 'closed') AS closed,
                  count(*) FILTER (outcome = 'missing') AS missing
           FROM origin_outcomes GROUP BY batch_id) USING (batch_id)
