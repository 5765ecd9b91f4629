-- uses: export_open_pages
SELECT id, name, value, status, updated_at, total, page, 100 AS page_size
FROM export_open_pages WHERE page = 1
