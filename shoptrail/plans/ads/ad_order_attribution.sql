WITH credited AS (
    SELECT user_id,
           (SELECT first(ad_id ORDER BY event_time DESC, ad_id) FROM ad_clicks click
            WHERE click.user_id = purchase.user_id::VARCHAR
              AND event_time BETWEEN ts - INTERVAL 24 HOUR AND ts) AS ad_id
    FROM typed_actions purchase
    WHERE kind = 'order'
)
SELECT ad_id, click_count, count(user_id) AS order_count, count(DISTINCT user_id) AS buyer_count
FROM (SELECT ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ad_id) LEFT JOIN credited USING (ad_id)
GROUP BY ad_id, click_count
