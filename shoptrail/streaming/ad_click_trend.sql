SELECT epoch_ms((epoch_us(arrival_time) // 10000000 + step) * 10000) AS window_end,
       epoch_ms(event_ms // 10000 * 10000) AS bucket_start, count(*) AS click_count
FROM (SELECT *, unnest(range(1, 7)) AS step FROM ad_clicks)
GROUP BY ALL
