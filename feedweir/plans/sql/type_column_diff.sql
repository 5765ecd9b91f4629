-- uses: layouts, type_drift, declared_columns
WITH judged AS (FROM layouts JOIN type_drift USING (schema_name, type_name, layout)),
standards AS (
    FROM judged WHERE is_standard
    QUALIFY row_number() OVER (PARTITION BY schema_name, type_name
                               ORDER BY db_id, type_table_object_id) = 1),
firsts AS (
    SELECT db_id, type_table_object_id, column_name, min(place) AS place,
           arg_min(declaration, place) AS declaration
    FROM declared_columns GROUP BY ALL),
wanted AS (
    SELECT j.db_id, j.type_table_object_id, column_name, place AS usual_place, declaration AS expected
    FROM standards JOIN firsts USING (db_id, type_table_object_id)
    JOIN judged j USING (schema_name, type_name) WHERE NOT j.is_standard),
present AS (
    SELECT db_id, type_table_object_id, column_name, place, declaration AS actual
    FROM judged JOIN firsts USING (db_id, type_table_object_id) WHERE NOT is_standard)
SELECT db_id, type_table_object_id, column_name,
       CASE WHEN actual IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra'
            WHEN expected <> actual THEN 'changed' WHEN usual_place <> place THEN 'moved' END AS change,
       expected, actual
FROM wanted FULL JOIN present USING (db_id, type_table_object_id, column_name)
WHERE change IS NOT NULL
