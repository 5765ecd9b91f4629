-- uses: stored
SELECT id, ((row_number() OVER w - 1) // 100 + 1)::INT AS page,
       ((row_number() OVER w - 1) % 100 + 1)::INT AS place,
       name, value, status, updated_at, count(*) OVER () AS total
FROM stored WHERE is_open WINDOW w AS (ORDER BY id)
