SELECT * FROM (
    SELECT tt.db_id, type_table_object_id, column_id, unnest([
               if(t.name IS NULL, 'dropped', NULL),
               if(t.name IN ('time', 'datetime2', 'datetimeoffset') AND scale <> 7, 'scale_lost', NULL),
               if(c.name LIKE '%]%', 'unescaped_name', NULL),
               if(NOT regexp_full_match(t.name, '\w*'), 'unquoted_type', NULL)]) AS problem,
           tt.name AS type_name, c.name AS column_name
    FROM cat_table_types tt
    JOIN cat_columns c ON c.db_id = tt.db_id AND c.object_id = tt.type_table_object_id
    LEFT JOIN cat_types t ON t.db_id = c.db_id AND t.user_type_id = c.user_type_id
    WHERE is_user_defined)
WHERE problem IS NOT NULL
