SELECT DISTINCT purchase.user_id, ad_id, event_time AS click_time, ts AS order_time,
       epoch_ms(ts) - event_ms AS delay_ms
FROM ad_clicks click JOIN typed_actions purchase ON click.user_id = purchase.user_id::VARCHAR
WHERE kind = 'order' AND epoch_ms(ts) - event_ms BETWEEN 0 AND 1800000
