-- One row for every product that a click, order or payment names, with its position from 1.
SELECT * EXCLUDE (ids), unnest(ids) AS product_id, generate_subscripts(ids, 1)::INTEGER AS position
FROM (SELECT *, CASE WHEN kind = 'click' AND click_product_id <> -1 THEN [click_product_id::VARCHAR]
                     WHEN kind = 'order' THEN regexp_extract_all(order_product_ids, '[^,]+')
                     WHEN kind = 'pay' THEN regexp_extract_all(pay_product_ids, '[^,]+') END AS ids
      FROM typed_actions)
