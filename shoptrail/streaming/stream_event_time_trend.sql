SELECT epoch_ms((event_ms // 10000 + step) * 10000) AS window_end, area, count(*) AS click_count
FROM (SELECT *, unnest(range(1, 7)) AS step FROM ad_clicks)
WHERE arrival_time BETWEEN event_time - INTERVAL 600 SECOND AND event_time + INTERVAL 600 SECOND
GROUP BY ALL
