-- Each product click of a session with the product clicked next, which is null for the last one.
SELECT session_id, click_product_id AS product_id,
       lead(click_product_id) OVER (PARTITION BY session_id ORDER BY ts, click_product_id) AS next_product_id
FROM session_actions
WHERE kind = 'click' AND click_product_id <> -1
