-- The well-formed records of the ad log, decoded.
SELECT log_partition, log_offset, arrival_time,
       TRY_CAST(fields[1] AS BIGINT) AS event_ms, epoch_ms(event_ms) AS event_time, event_time::DATE AS date,
       fields[2] AS area, fields[3] AS city, fields[4] AS user_id, fields[5] AS ad_id
FROM ad_records
WHERE status = 'ok'
