-- uses: layouts
SELECT *, row_number() OVER (PARTITION BY schema_name, type_name ORDER BY db_count DESC, layout) = 1
              AS is_standard
FROM (SELECT schema_name, type_name, layout, count(DISTINCT db_id) AS db_count,
             min(db_id) AS first_db_id
      FROM layouts GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY schema_name, type_name) > 1
