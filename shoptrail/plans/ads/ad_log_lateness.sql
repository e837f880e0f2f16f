SELECT date_trunc('hour', arrival_time) AS arrival_hour, count(*) AS click_count,
       count(*) FILTER (lag < 0) AS early_count,
       count(*) FILTER (lag > 60000) AS late_count,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_ms,
       max(lag) AS max_lag_ms
FROM (SELECT arrival_time, epoch_us(arrival_time) // 1000 - event_ms AS lag FROM ad_clicks)
GROUP BY arrival_hour
