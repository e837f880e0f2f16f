SELECT DISTINCT user_id, product_id, ts AS order_time,
       CASE WHEN (SELECT max(ts) FROM typed_actions) > ts + INTERVAL 1800 SECOND THEN 'unpaid' ELSE 'waiting' END
           AS status
FROM product_mentions ordered
WHERE kind = 'order' AND ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_mentions paid
                  WHERE paid.kind = 'pay' AND paid.user_id = ordered.user_id AND paid.product_id = ordered.product_id
                    AND paid.ts BETWEEN ordered.ts AND ordered.ts + INTERVAL 1800 SECOND)
