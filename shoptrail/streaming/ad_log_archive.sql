SELECT log_partition, log_offset, 'ok' AS status, event_time, area, city, user_id, ad_id FROM ad_clicks
UNION ALL BY NAME
SELECT log_partition, log_offset, status FROM ad_records WHERE status <> 'ok'
