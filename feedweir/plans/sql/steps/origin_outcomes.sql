-- The staged rows of the batches that pass, and what becomes of each.
-- uses: origin_staged, stored
SELECT s.batch_id, s.pos, s.id, s.name, s.value, s.status, s.updated_at,
       CASE WHEN t.is_open THEN 'updated' WHEN t.id IS NULL THEN 'missing' ELSE 'closed' END AS outcome
FROM origin_staged s LEFT JOIN stored t ON s.id = t.id
WHERE s.batch_id NOT IN (SELECT batch_id FROM origin_staged WHERE stage_error IS NOT NULL)
