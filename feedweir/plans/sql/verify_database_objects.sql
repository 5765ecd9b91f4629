-- uses: contract_problems
SELECT contract_id, db_id, count(*) FILTER (place = 1) = 0 AS table_type_exists,
       count(*) FILTER (place = 2) = 0 AS stored_proc_exists,
       coalesce(list(message ORDER BY place) FILTER (message IS NOT NULL), []) AS issues
FROM db_contracts LEFT JOIN contract_problems USING (contract_id, db_id) GROUP BY contract_id, db_id
