-- uses: feed_staged
WITH faults AS (
    SELECT batch_id, stage_error, count(*) AS unfit
    FROM feed_staged WHERE stage_error IS NOT NULL GROUP BY ALL),
fitting AS (
    SELECT batch_id, count(*) FILTER (stage_error IS NULL) AS sound FROM feed_staged GROUP BY ALL)
SELECT source_id, stage_error, sum(unfit)::BIGINT AS unfit, count(*) AS batches_failed,
       sum(sound)::BIGINT AS sound_rows_lost
FROM faults JOIN fitting USING (batch_id) JOIN batches USING (batch_id)
GROUP BY source_id, stage_error
