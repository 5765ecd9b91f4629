-- uses: replaced
SELECT id, batch_id, old_name, name AS new_name, old_value, value AS new_value, old_status,
       status AS new_status, list_filter([
           if(name IS DISTINCT FROM old_name, 'name', NULL),
           if(value IS DISTINCT FROM old_value, 'value', NULL),
           if(status IS DISTINCT FROM old_status, 'status', NULL),
           if(updated_at IS DISTINCT FROM old_updated_at, 'updated_at', NULL)],
           lambda field: field IS NOT NULL) AS changed
FROM replaced
