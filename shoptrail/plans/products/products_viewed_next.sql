SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY session_count DESC, next_product_id)::INTEGER AS rank,
       next_product_id, session_count
FROM (SELECT product_id, next_product_id, count(DISTINCT session_id) AS session_count
      FROM product_steps
      WHERE product_id <> next_product_id
      GROUP BY ALL)
QUALIFY rank <= 5
