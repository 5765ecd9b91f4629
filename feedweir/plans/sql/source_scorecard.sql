-- uses: calls, feed_tallies
SELECT ['day', 'source', 'all'][1 + grouping(source_id) + grouping(day)] AS level, source_id, day,
       count(*) AS calls, count(*) FILTER (unfit) AS failed,
       coalesce(sum(t.fetched) FILTER (NOT unfit), 0)::BIGINT AS fetched,
       coalesce(sum(t.rejected) FILTER (NOT unfit), 0)::BIGINT AS rejected,
       coalesce(sum(t.updated), 0)::BIGINT AS updated, coalesce(sum(t.closed), 0)::BIGINT AS closed,
       coalesce(sum(t.missing), 0)::BIGINT AS missing,
       sum(t.updated) / sum(t.fetched) FILTER (NOT unfit) AS update_rate
FROM calls LEFT JOIN feed_tallies t USING (batch_id) WHERE kind = 'feed'
GROUP BY ROLLUP (source_id, day)
