WITH batched AS (
    SELECT *, epoch_ms((epoch_us(arrival_time) // 5000000 + 1) * 5000) AS batch_end
    FROM ad_clicks ANTI JOIN blacklist USING (user_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY date, ad_id, user_id ORDER BY batch_end) AS so_far FROM batched
)
SELECT date, ad_id, user_id, count(*) AS click_count, banned_at
FROM (SELECT *, min(batch_end) FILTER (so_far >= 10) OVER (PARTITION BY user_id) AS banned_at FROM counted)
WHERE banned_at IS NULL OR batch_end <= banned_at
GROUP BY ALL
