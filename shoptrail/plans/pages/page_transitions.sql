SELECT page_id AS from_page, next_page AS to_page, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS conversion
FROM page_views
GROUP BY page_id, next_page
QUALIFY next_page IS NOT NULL
