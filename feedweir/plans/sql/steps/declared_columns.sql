-- The columns of user-defined table types, with their declarations and places.
SELECT tt.db_id, tt.type_table_object_id, c.column_id, s.name AS schema_name, tt.name AS type_name,
       c.name AS column_name,
       row_number() OVER (PARTITION BY c.db_id, c.object_id ORDER BY c.column_id) AS place,
       printf('[%s] %s%s %s', c.name, t.name, CASE
           WHEN regexp_full_match(t.name, 'decimal|numeric') THEN printf('(%d,%d)', c.precision, c.scale)
           WHEN NOT regexp_full_match(t.name, 'n?(var)?char|(var)?binary') THEN ''
           WHEN c.max_length = -1 THEN '(MAX)'
           ELSE printf('(%d)', c.max_length // if(t.name LIKE 'n%', 2, 1)) END,
           if(c.is_nullable, 'NULL', 'NOT NULL')) AS declaration
FROM cat_table_types tt
JOIN cat_schemas s ON (s.db_id, s.schema_id) = (tt.db_id, tt.schema_id)
JOIN cat_columns c ON (c.db_id, c.object_id) = (tt.db_id, tt.type_table_object_id)
JOIN cat_types t ON (t.db_id, t.user_type_id) = (c.db_id, c.user_type_id)
WHERE tt.is_user_defined
