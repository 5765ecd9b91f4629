-- uses: contract_problems, calls
SELECT contract_id, problem, db_id, message, count(batch_id) AS blocked_fetches,
       count(DISTINCT source_id) AS blocked_sources, min(requested_at) AS first_blocked_at
FROM contract_problems LEFT JOIN (FROM calls WHERE kind = 'fetch') USING (contract_id) GROUP BY ALL
