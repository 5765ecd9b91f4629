-- uses: coerce_records
SELECT batch_id, pos, list_filter([
           if(id IS NULL, 'Invalid or missing ID', NULL),
           if(name = '', 'Name is required', NULL),
           if(length(regexp_replace(name, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 255,
              'Name exceeds maximum length (255 characters)', NULL),
           if(value IS NULL, 'Invalid value format', NULL),
           if(status = '', 'Status is required', NULL)], lambda error: error IS NOT NULL) AS errors
FROM coerce_records
