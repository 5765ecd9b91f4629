-- uses: replaced, stored
SELECT *, ((SELECT coalesce(sum(value), 0) FROM stored WHERE is_open)
           + sum(value_in - value_out) OVER (ORDER BY batch_id))::DECIMAL(28,2) AS open_total
FROM (SELECT batch_id, count(*) AS updated, sum(value)::DECIMAL(28,2) AS value_in,
             coalesce(sum(old_value), 0)::DECIMAL(28,2) AS value_out
      FROM replaced GROUP BY batch_id)
