WITH marked AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) > 60000, true) AS opens
    FROM ad_clicks
)
SELECT user_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS click_count,
       count(DISTINCT ad_id) AS ad_count
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY event_ms) AS burst FROM marked)
GROUP BY user_id, burst
HAVING count(*) >= 5
