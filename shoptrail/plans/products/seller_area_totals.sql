SELECT ['seller_area', 'seller', 'area', 'all'][grouping(seller, area) + 1] AS level, seller, area,
       count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'order') AS order_count,
       count(*) FILTER (kind = 'pay') AS pay_count
FROM (SELECT kind, coalesce(extend_info, 'unknown') AS seller, coalesce(area, 'unknown') AS area
      FROM product_mentions line
      LEFT JOIN product_info product ON line.product_id = product.product_id::VARCHAR
      LEFT JOIN city_info USING (city_id))
GROUP BY CUBE (seller, area)
HAVING count(*) > 0
