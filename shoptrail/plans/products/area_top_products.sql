WITH city_clicks AS (
    SELECT area, city_id, click_product_id AS product_id, count(*) AS clicks
    FROM typed_actions JOIN city_info USING (city_id)
    WHERE kind = 'click' AND click_product_id <> -1 AND area IS NOT NULL
    GROUP BY ALL
)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY sum(clicks) DESC, product_id)::INTEGER AS rank,
       product_id, product_name, sum(clicks)::BIGINT AS click_count,
       first(city_id ORDER BY clicks DESC, city_id) AS top_city_id, max(clicks) / sum(clicks) AS top_city_share
FROM city_clicks LEFT JOIN product_info USING (product_id)
GROUP BY area, product_id, product_name
QUALIFY rank <= 3
