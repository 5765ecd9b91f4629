-- uses: answers, items, members
SELECT batch_id, failure_status,
       CASE failure_status
           WHEN 408 THEN 'API request timeout'
           WHEN 502 THEN 'External API error: ' || http_status || ' - ' || coalesce(status_text, '')
           WHEN 500 THEN 'Failed to fetch and update records' END AS failure_message,
       CASE WHEN failure_status IS NULL THEN len(items) END AS elements
FROM (SELECT *, CASE
          WHEN error_code = 'ECONNABORTED' THEN 408
          WHEN http_status <> 0 AND http_status NOT BETWEEN 200 AND 299 THEN 502
          WHEN answers.items IS NULL
            OR batch_id IN (SELECT batch_id FROM items WHERE coalesce(json_type(item), 'NULL') = 'NULL')
            OR batch_id IN (SELECT batch_id FROM members
                            WHERE key IN ('name', 'status') AND kind NOT IN ('string', 'null'))
          THEN 500 END AS failure_status
      FROM answers)
