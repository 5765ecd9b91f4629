-- Each table type with its declarations in order.
-- uses: declared_columns
SELECT db_id, type_table_object_id, schema_name, type_name,
       list(declaration ORDER BY place) AS declarations,
       string_agg(declaration, ', ' ORDER BY place) AS layout
FROM declared_columns GROUP BY ALL
