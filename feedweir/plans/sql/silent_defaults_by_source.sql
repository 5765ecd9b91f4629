-- uses: feed_staged, stored
SELECT source_id, count(*) AS accepted, count(*) FILTER (number IS NULL) AS value_defaulted,
       count(*) FILTER (status_text = '') AS status_defaulted,
       count(*) FILTER (time_absent) AS time_defaulted,
       count(*) FILTER (number IS NULL AND t.is_open AND t.value <> 0) AS values_at_risk
FROM feed_staged JOIN batches USING (batch_id) LEFT JOIN stored t USING (id) GROUP BY source_id
