-- uses: answers
SELECT batch_id, url,
       coalesce(len(list_distinct(list_transform(headers, lambda h: h.name))), 0)::INT AS headers_sent,
       http_status, status_text, if(delivered IS NULL, 'ENORESPONSE', error_code) AS error_code,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM batches LEFT JOIN answers USING (batch_id) WHERE kind = 'fetch' AND url IS NOT NULL
