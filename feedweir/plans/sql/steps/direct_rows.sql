-- Each direct record once.
SELECT DISTINCT * FROM direct_records
