-- uses: declared_columns
SELECT db_id, type_table_object_id, column_id, schema_name, type_name, declaration FROM declared_columns
