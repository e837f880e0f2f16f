SELECT date, area, row_number() OVER (PARTITION BY date, area ORDER BY count(*) DESC, ad_id)::INTEGER AS rank, ad_id,
       count(*) AS click_count
FROM ad_clicks ANTI JOIN blacklist USING (user_id) ANTI JOIN ad_blacklist_detect USING (user_id)
GROUP BY date, area, ad_id
QUALIFY rank <= 3
