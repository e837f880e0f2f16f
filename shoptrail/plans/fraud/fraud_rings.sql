WITH RECURSIVE moments AS (
    SELECT DISTINCT ad_id, area, city, event_ms // 1000 AS second, user_id FROM ad_clicks
), links AS MATERIALIZED (
    SELECT a.user_id AS reached, b.user_id AS onward
    FROM moments a JOIN moments b USING (ad_id, area, city, second)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reach (user_id, reached) AS (
    SELECT DISTINCT reached, reached FROM links
    UNION
    SELECT user_id, onward FROM reach JOIN links USING (reached)
)
SELECT user_id, min(reached) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (reached IN (SELECT user_id FROM blacklist)) AS listed_count
FROM reach
GROUP BY user_id
