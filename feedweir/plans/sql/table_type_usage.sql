SELECT *, len(used_by) = 0 AND contract_count = 0 AS unused
FROM (SELECT db_id, type_table_object_id, name AS type_name,
             coalesce((SELECT list(p.name ORDER BY p.name) FROM cat_procedures p
                       WHERE p.db_id = t.db_id AND p.object_id IN (
                           SELECT object_id FROM cat_parameters a
                           WHERE a.db_id = t.db_id AND a.user_type_id = t.user_type_id)), []) AS used_by,
             (SELECT count(*) FROM db_contracts c
              WHERE c.db_id = t.db_id AND c.type_name = t.name) AS contract_count
      FROM cat_table_types t WHERE is_user_defined)
