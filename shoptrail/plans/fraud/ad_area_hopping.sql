SELECT user_id, count(*) FILTER (hop) AS hop_count, min(event_time) FILTER (hop) AS first_hop_at,
       count(DISTINCT area) AS area_count
FROM (SELECT *, area <> lag(area) OVER journey AND event_ms - lag(event_ms) OVER journey <= 60000 AS hop
      FROM ad_clicks
      WHERE area NOT IN ('', 'null')
      WINDOW journey AS (PARTITION BY user_id ORDER BY event_ms, area))
GROUP BY user_id
HAVING hop_count >= 3
