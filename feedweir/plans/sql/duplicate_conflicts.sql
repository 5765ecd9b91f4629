-- uses: feed_cleaned
WITH firsts AS (
    SELECT * FROM feed_cleaned WHERE valid QUALIFY pos = min(pos) OVER (PARTITION BY batch_id, id))
SELECT batch_id, id, accepted_pos, count(*) AS dropped, count(*) FILTER (differs) AS differing,
       count(*) FILTER (differs AND is_later) AS newer
FROM (SELECT batch_id, id, a.pos AS accepted_pos, d.own_time > a.own_time AS is_later,
             d.name <> a.name OR d.value <> a.value OR d.status <> a.status AS differs
      FROM firsts a JOIN feed_cleaned d USING (batch_id, id) WHERE d.valid AND d.pos > a.pos)
GROUP BY batch_id, id, accepted_pos HAVING differing > 0
