-- uses: verify_database_objects, classify_responses, fetch_tallies
WITH fetches AS (
    SELECT batch_id, issues, fetched, updated, errors, coalesce(len(issues) > 0, false) AS blocked,
           coalesce(failure_status, if(elements IS NULL OR unfit, 500, NULL)) AS failure,
           coalesce(failure_message, 'Failed to fetch and update records') AS message
    FROM batches LEFT JOIN verify_database_objects USING (contract_id)
    LEFT JOIN classify_responses USING (batch_id) LEFT JOIN fetch_tallies USING (batch_id)
    WHERE kind = 'fetch')
SELECT batch_id, coalesce(fetched, 0) AS fetched, coalesce(updated, 0) AS updated,
       coalesce(fetched - updated, 0) AS skipped, coalesce(errors, []) AS errors,
       NULL::INT AS failure_status, NULL::VARCHAR AS failure_message
FROM fetches WHERE NOT blocked AND failure IS NULL
UNION ALL
SELECT batch_id, NULL, NULL, NULL, NULL, failure, message FROM fetches WHERE NOT blocked AND failure > 0
UNION ALL
SELECT batch_id, 0, 0, 0, issues, NULL, NULL FROM fetches WHERE blocked
