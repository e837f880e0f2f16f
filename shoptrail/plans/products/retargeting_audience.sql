SELECT user_id, product_id, count(*) AS click_count, count(DISTINCT ts::DATE) AS day_count, max(ts) AS last_clicked
FROM product_mentions
ANTI JOIN (SELECT user_id, product_id FROM product_mentions WHERE kind <> 'click' AND ts IS NOT NULL)
    USING (user_id, product_id)
WHERE ts IS NOT NULL
GROUP BY user_id, product_id
HAVING day_count >= 2
