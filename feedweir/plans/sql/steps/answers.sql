-- Each response once, and the elements of its body if that was delivered and is a JSON array.
SELECT *, CASE WHEN delivered AND json_valid(body) THEN
              CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
             coalesce(error_code IS NULL AND http_status BETWEEN 200 AND 299, false) AS delivered
      FROM responses)
