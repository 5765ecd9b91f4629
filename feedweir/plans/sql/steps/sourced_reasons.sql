-- Each reason of each rejected row of a logged batch, by its short code.
-- uses: feed_rejects, calls
SELECT batch_id, pos, source_id, day, message, place,
       CASE WHEN text LIKE 'Invalid%' THEN 'invalid_id' WHEN text LIKE 'Name is%' THEN 'name_missing'
            WHEN text LIKE 'Name exceeds%' THEN 'name_too_long' ELSE 'duplicate' END AS reason
FROM (SELECT *, unnest(reasons) AS text, generate_subscripts(reasons, 1) AS place FROM feed_rejects)
JOIN calls USING (batch_id)
