SELECT 'blacklist' AS store_key, user_id AS field, NULL::VARCHAR AS value
FROM (SELECT user_id FROM blacklist UNION SELECT user_id FROM ad_blacklist_enforced WHERE banned_at IS NOT NULL)
UNION ALL SELECT 'blacklist1', user_id, NULL FROM ad_blacklist_detect
UNION ALL SELECT 'date:ads:user:click', store_field, sum(click_count)::VARCHAR FROM ad_user_click_counters GROUP BY 2
UNION ALL SELECT 'date:area:city:ads', store_field, sum(click_count)::VARCHAR FROM ad_click_counts GROUP BY 2
UNION ALL SELECT store_key, area, top_ads_json FROM area_top_ads
UNION ALL SELECT 'line_counts:' || epoch_ms(batch_start), line, line_count::VARCHAR FROM line_counts
