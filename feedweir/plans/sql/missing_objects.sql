-- uses: contract_problems
SELECT contract_id, db_id, problem, message FROM contract_problems WHERE place IN (1, 2)
