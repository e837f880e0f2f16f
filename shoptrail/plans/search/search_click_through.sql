WITH searched AS (
    SELECT session_id, ts, keyword FROM searches WHERE session_id IS NOT NULL AND ts IS NOT NULL
), credited AS (
    SELECT keyword, click_category_id, count(*) AS clicks
    FROM (SELECT * FROM session_actions WHERE kind = 'click')
    ASOF JOIN (SELECT session_id, ts, min(keyword) AS keyword FROM searched GROUP BY ALL) USING (session_id, ts)
    GROUP BY ALL
)
SELECT keyword, search_count, coalesce(sum(clicks), 0)::BIGINT AS click_count,
       first(click_category_id ORDER BY clicks DESC, click_category_id) AS top_category_id
FROM (SELECT keyword, count(*) AS search_count FROM searched GROUP BY keyword) LEFT JOIN credited USING (keyword)
GROUP BY keyword, search_count
