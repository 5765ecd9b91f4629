-- uses: layouts
SELECT db_id, type_table_object_id, schema_name, type_name, len(declarations)::INT AS column_count,
       printf(e'\nCREATE TYPE [%s].[%s] AS TABLE\n(\n    %s\n);\nGO\n\n',
              schema_name, type_name, array_to_string(declarations, e',\n    ')) AS ddl
FROM layouts
