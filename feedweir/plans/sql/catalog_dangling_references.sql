SELECT db_id, link, missing_id, count(*) AS referrers FROM (
    SELECT db_id, 'type_schema' AS link, schema_id AS missing_id
    FROM cat_table_types ANTI JOIN cat_schemas USING (db_id, schema_id)
    UNION ALL
    SELECT db_id, 'type_entry', user_type_id
    FROM cat_table_types ANTI JOIN cat_types USING (db_id, user_type_id)
    UNION ALL
    SELECT t.db_id, 'type_body', type_table_object_id FROM cat_table_types t
    ANTI JOIN cat_columns c ON c.db_id = t.db_id AND c.object_id = t.type_table_object_id
    UNION ALL
    SELECT db_id, 'column_type', user_type_id
    FROM cat_columns ANTI JOIN cat_types USING (db_id, user_type_id)
    UNION ALL
    SELECT db_id, 'parameter_type', user_type_id
    FROM cat_parameters ANTI JOIN cat_types USING (db_id, user_type_id)
    UNION ALL
    SELECT db_id, 'parameter_procedure', object_id
    FROM cat_parameters ANTI JOIN cat_procedures USING (db_id, object_id))
GROUP BY ALL
