-- uses: replaced
SELECT old_status, status AS new_status, count(*) AS updates, count(DISTINCT id) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY old_status) AS share
FROM replaced GROUP BY old_status, status
