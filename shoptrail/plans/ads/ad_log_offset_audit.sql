WITH offsets AS (
    SELECT log_partition, log_offset,
           log_offset - dense_rank() OVER (PARTITION BY log_partition ORDER BY log_offset) AS run
    FROM ads_log
)
SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) - count(DISTINCT log_offset) AS redelivered,
       lead(min(log_offset)) OVER (PARTITION BY log_partition ORDER BY run) - max(log_offset) - 1 AS missing_after
FROM offsets
GROUP BY log_partition, run
