-- uses: type_definitions
WITH proposals AS (
    SELECT *, count(*) OVER (PARTITION BY type_name) AS variants
    FROM (SELECT type_name, ddl, count(DISTINCT db_id) AS donors FROM type_definitions GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY type_name ORDER BY donors DESC, ddl) = 1)
SELECT DISTINCT db_id, type_name, ddl, coalesce(donors, 0) AS donors, coalesce(variants, 0) AS variants
FROM db_contracts c LEFT JOIN proposals USING (type_name)
WHERE NOT EXISTS (FROM cat_table_types t WHERE t.db_id = c.db_id AND t.name = c.type_name)
