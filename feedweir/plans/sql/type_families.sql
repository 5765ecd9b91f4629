-- uses: layouts
WITH RECURSIVE sets AS (
    SELECT db_id, type_table_object_id AS member, list_distinct(declarations) AS tokens FROM layouts),
alike AS (
    SELECT db_id, a.member, b.member AS partner FROM sets a JOIN sets b USING (db_id)
    WHERE 10 * len(list_intersect(a.tokens, b.tokens)) >= 7 * list_unique(a.tokens || b.tokens)),
reachable AS (
    FROM alike
    UNION
    SELECT r.db_id, r.member, a.partner
    FROM reachable r JOIN alike a ON a.db_id = r.db_id AND a.member = r.partner)
SELECT db_id, member AS type_table_object_id, min(partner) AS family_id, count(*) AS family_size
FROM reachable GROUP BY ALL
