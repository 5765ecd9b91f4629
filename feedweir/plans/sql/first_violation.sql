-- uses: direct_coerced
SELECT batch_id, pos,
       'Failed to update records: Invalid data in record ' || (pos + 1) || ': '
           || coalesce(reason, 'Duplicate ID: ' || id) AS failure_message
FROM (SELECT *, min(pos) OVER (PARTITION BY batch_id, id) AS first_pos FROM direct_coerced)
WHERE reason IS NOT NULL OR pos > first_pos
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY reason IS NULL, pos) = 1
