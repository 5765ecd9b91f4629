-- uses: type_definitions
SELECT db_id, count(*) AS types,
       string_agg(ddl, '' ORDER BY schema_name, type_name, type_table_object_id) AS script
FROM type_definitions GROUP BY db_id
