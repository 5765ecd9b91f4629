-- uses: feed_cleaned
SELECT c.id, count(*) AS sent FROM feed JOIN feed_cleaned c USING (batch_id, pos)
WHERE c.id IS NOT NULL GROUP BY c.id QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
