-- Every array element at its 0-based position.
-- uses: answers
SELECT batch_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item FROM answers
