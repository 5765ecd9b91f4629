-- uses: layouts
SELECT contract_id, type_table_object_id, place::INT AS place,
       ['[Id] int NOT NULL', '[Name] nvarchar(255) NOT NULL', '[Value] decimal(10,2) NOT NULL',
        '[Status] nvarchar(50) NOT NULL', '[UpdatedAt] datetime2 NOT NULL'][place] AS expected,
       declarations[place] AS actual
FROM (SELECT *, unnest(generate_series(1, greatest(5, len(declarations)))) AS place
      FROM db_contracts JOIN layouts USING (db_id, type_name))
WHERE expected IS DISTINCT FROM actual
