SELECT date, ad_id, user_id, concat_ws('_', date, ad_id, user_id) AS store_field, click_count,
       max(click_count) OVER (PARTITION BY user_id) >= 10 AS flagged
FROM daily_user_counts
