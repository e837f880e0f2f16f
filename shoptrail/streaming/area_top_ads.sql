SELECT date, area, 'top3_ads_per_day:' || date AS store_key,
       '{' || string_agg(to_json(ad_id) || ':' || clicks, ',' ORDER BY rank) || '}' AS top_ads_json
FROM (SELECT date, area, ad_id, count(*) AS clicks,
             row_number() OVER (PARTITION BY date, area ORDER BY count(*) DESC, ad_id) AS rank
      FROM ad_clicks
      GROUP BY date, area, ad_id)
WHERE rank <= 3
GROUP BY date, area
