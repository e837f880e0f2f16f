SELECT user_id, session_id, action_time, kind, position, line.product_id, product.product_id IS NOT NULL AS known,
       product_name, extend_info
FROM product_mentions line LEFT JOIN product_info product ON line.product_id = product.product_id::VARCHAR
WHERE kind <> 'click'
