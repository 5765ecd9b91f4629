-- Each contract's problems, numbered in the order they are reported.
WITH found AS (
    SELECT *, EXISTS (FROM cat_table_types t WHERE t.db_id = c.db_id AND t.name = type_name) AS has_type,
           (SELECT min(object_id) FROM cat_procedures p
            WHERE p.db_id = c.db_id AND p.name = proc_name) AS object_id
    FROM db_contracts c),
typed AS (
    SELECT * FROM found
    LEFT JOIN (SELECT db_id, object_id, p.name AS param_name, t.name AS actual
               FROM cat_parameters p JOIN cat_types t USING (db_id, user_type_id))
    USING (db_id, object_id, param_name))
SELECT contract_id, db_id, 1 AS place, 'type_missing' AS problem,
       'User-defined table type "' || type_name || '" does not exist' AS message
FROM typed WHERE NOT has_type
UNION ALL
SELECT contract_id, db_id, 2, 'procedure_missing', 'Stored procedure "' || proc_name || '" does not exist'
FROM typed WHERE object_id IS NULL
UNION ALL
SELECT contract_id, db_id, 3, 'parameter_missing', 'Stored procedure missing ' || param_name || ' parameter'
FROM typed WHERE object_id IS NOT NULL AND actual IS NULL
UNION ALL
SELECT contract_id, db_id, 4, 'parameter_type',
       param_name || ' parameter type is ' || actual || ', expected ' || type_name
FROM typed WHERE actual <> type_name
