-- uses: feed_outcomes
SELECT batch_id, count(*) AS staged, sum(id)::BIGINT AS id_sum, sum(value)::DECIMAL(28,2) AS value_sum,
       sum(strlen(name))::BIGINT AS name_bytes, sum(strlen(status))::BIGINT AS status_bytes,
       max(updated_at) AS latest_update
FROM feed_outcomes GROUP BY batch_id
