-- uses: stored, answers, fetch_outcomes, verify_database_objects, fetch_and_update_records
WITH fetches AS (
    SELECT batch_id, url IS NOT NULL AND NOT blocked AS requested, url IS NULL AND NOT blocked AS lost
    FROM (SELECT batch_id, url, coalesce(len(issues) > 0, false) AS blocked
          FROM batches LEFT JOIN verify_database_objects USING (contract_id) WHERE kind = 'fetch')),
survivors AS (
    SELECT batch_id, count(*) AS surviving, sum(value) AS surviving_value
    FROM (SELECT batch_id, value FROM fetch_outcomes JOIN fetches USING (batch_id)
          WHERE requested AND outcome = 'updated'
          QUALIFY batch_id = max(batch_id) OVER (PARTITION BY id))
    GROUP BY batch_id)
SELECT batch_id, requested, if(requested, sha256(body), NULL) AS body_sha256,
       if(lost, NULL, fetched) AS fetched, if(lost, NULL, updated) AS updated,
       if(lost, NULL, skipped) AS skipped, if(lost, NULL, errors) AS errors,
       if(lost, 500, failure_status) AS failure_status,
       if(lost, 'Failed to fetch and update records', failure_message) AS failure_message,
       coalesce(surviving, 0) AS surviving,
       coalesce(surviving_value, 0)::DECIMAL(28,2) AS surviving_value
FROM fetches JOIN fetch_and_update_records USING (batch_id)
LEFT JOIN answers USING (batch_id) LEFT JOIN survivors USING (batch_id)
