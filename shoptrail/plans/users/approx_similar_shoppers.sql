WITH sets AS (
    SELECT user_id, click_product_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, click_product_id FROM typed_actions WHERE kind = 'click' AND click_product_id <> -1)
    QUALIFY size >= 5
)
SELECT a.user_id, b.user_id AS other_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b USING (click_product_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
