SELECT DISTINCT event_time, area, city, user_id, ad_id FROM ad_clicks
