SELECT CASE grouping(date, area, city) WHEN 0 THEN 'city' WHEN 1 THEN 'area' WHEN 3 THEN 'date' ELSE 'ad' END AS level,
       ad_id, date, area, city, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM ad_clicks
GROUP BY ad_id, ROLLUP (date, area, city)
