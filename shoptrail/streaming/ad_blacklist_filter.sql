SELECT log_partition, log_offset, event_time, area, city, user_id, ad_id
FROM ad_clicks ANTI JOIN blacklist USING (user_id)
