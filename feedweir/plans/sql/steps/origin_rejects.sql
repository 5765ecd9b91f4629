-- The rows that are not accepted, with their reasons and their line.
-- uses: origin_cleaned, origin_staged
SELECT c.batch_id, c.pos,
       c.faults || if(a.pos < c.pos, ['Duplicate ID found at index ' || a.accepted_index], []) AS reasons,
       'Record ' || (c.pos + 1) || ' (ID: ' || coalesce(c.raw_id, 'undefined') || '): '
           || array_to_string(reasons, ', ') AS message
FROM origin_cleaned c LEFT JOIN origin_staged a USING (batch_id, id)
WHERE a.pos IS DISTINCT FROM c.pos
