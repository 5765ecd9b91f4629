-- uses: classify_responses, answers
SELECT source_id, date_trunc('hour', received_at) AS hour_start, count(*) AS answered,
       count(elements) AS usable, count(*) FILTER (failure_status = 408) AS timeouts,
       count(*) FILTER (failure_status = 502) AS upstream_errors,
       count(*) FILTER (failure_status = 500) AS other_failures,
       coalesce(sum(elements), 0)::BIGINT AS records
FROM classify_responses JOIN answers USING (batch_id) JOIN batches USING (batch_id) GROUP BY ALL
