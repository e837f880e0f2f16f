SELECT date, area, city, ad_id, concat_ws('_', date, area, city, ad_id) AS store_field, count(*) AS click_count
FROM ad_clicks
GROUP BY ALL
