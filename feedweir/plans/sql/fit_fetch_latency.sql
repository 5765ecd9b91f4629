-- uses: answers, calls
SELECT source_id, count(*) AS fetches,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS base_ms,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS ms_per_byte,
       if(ms_per_byte > 0, (30000 - base_ms) / ms_per_byte, NULL) AS timeout_bytes
FROM (SELECT source_id, strlen(body) AS x, (epoch_us(received_at) - epoch_us(requested_at)) / 1e3 AS y
      FROM answers JOIN calls USING (batch_id) WHERE delivered AND body IS NOT NULL)
GROUP BY source_id
