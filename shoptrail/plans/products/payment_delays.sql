WITH lines AS (
    SELECT DISTINCT kind, user_id, product_id, ts FROM product_mentions WHERE ts IS NOT NULL
), delays AS (
    SELECT paid.ts::DATE AS day, date_diff('second', max(ordered.ts), paid.ts) AS delay
    FROM lines paid JOIN lines ordered USING (user_id, product_id)
    WHERE paid.kind = 'pay' AND ordered.kind = 'order' AND ordered.ts <= paid.ts
    GROUP BY user_id, product_id, paid.ts
)
SELECT day, count(*) AS payment_count,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_s,
       list(delay ORDER BY delay)[(90 * count(*) + 99) // 100] AS p90_s,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_s,
       max(delay) AS max_s
FROM delays
GROUP BY day
