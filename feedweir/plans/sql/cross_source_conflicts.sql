-- uses: feed_outcomes
SELECT id, count(DISTINCT source_id) AS sources, count(*) AS updates,
       count(*) FILTER (handover) AS handovers, count(*) FILTER (handover AND differs) AS conflicts,
       arg_max(source_id, batch_id) AS last_source_id
FROM (SELECT id, batch_id, source_id, source_id <> lag(source_id) OVER w AS handover,
             name <> lag(name) OVER w OR value <> lag(value) OVER w
                 OR status <> lag(status) OVER w AS differs
      FROM feed_outcomes JOIN batches USING (batch_id) WHERE outcome = 'updated'
      WINDOW w AS (PARTITION BY id ORDER BY batch_id))
GROUP BY id HAVING sources > 1
