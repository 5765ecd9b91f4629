WITH required AS (
    SELECT contract_id, db_id, 'table_type' AS kind, type_name AS required_name FROM db_contracts
    UNION ALL
    SELECT contract_id, db_id, 'procedure', proc_name FROM db_contracts),
deployed AS (
    SELECT db_id, 'table_type' AS kind, name FROM cat_table_types
    UNION ALL
    SELECT db_id, 'procedure', name FROM cat_procedures)
SELECT contract_id, db_id, kind, required_name, min(name) AS deployed_name
FROM required JOIN deployed USING (db_id, kind) WHERE lower(name) = lower(required_name)
GROUP BY ALL HAVING NOT bool_or(name = required_name)
