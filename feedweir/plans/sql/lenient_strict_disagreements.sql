-- uses: feed_cleaned, feed_coerced
SELECT batch_id, pos, l.valid AS lenient_ok, s.reason IS NULL AS strict_ok,
       l.value AS lenient_value, s.value AS strict_value
FROM feed_cleaned l JOIN feed_coerced s USING (batch_id, pos)
WHERE lenient_ok <> strict_ok OR (lenient_ok AND l.value <> s.value)
