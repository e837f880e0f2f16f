WITH handover AS (
    SELECT log_partition, max(log_offset) AS last_offset
    FROM ad_records
    WHERE arrival_time < TIMESTAMP '2024-03-15'
    GROUP BY log_partition
)
SELECT date_trunc('hour', event_time) AS hour_start, ad_id,
       count(*) FILTER (log_offset <= last_offset) AS backfill_count,
       count(*) FILTER (last_offset IS NULL OR log_offset > last_offset) AS stream_count,
       count(*) AS click_count
FROM (SELECT DISTINCT * FROM ad_clicks) LEFT JOIN handover USING (log_partition)
GROUP BY ALL
