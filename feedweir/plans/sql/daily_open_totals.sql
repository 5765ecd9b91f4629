-- uses: stored, feed_outcomes, calls
WITH states AS (
    SELECT id, NULL::BIGINT AS batch_id, DATE '-infinity' AS since, status, value
    FROM stored WHERE is_open
    UNION ALL
    SELECT id, batch_id, day, status, value
    FROM feed_outcomes JOIN calls USING (batch_id) WHERE outcome = 'updated')
SELECT day, status, count(*) AS records, coalesce(sum(value), 0)::DECIMAL(28,2) AS total_value
FROM (SELECT day, status, value FROM states JOIN (SELECT DISTINCT day FROM calls) ON since <= day
      QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY batch_id DESC NULLS LAST) = 1)
GROUP BY day, status
