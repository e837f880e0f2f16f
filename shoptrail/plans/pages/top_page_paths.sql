WITH paths AS (
    SELECT session_id, page_id AS page_1, lead(page_id) OVER session AS page_2, lead(page_id, 2) OVER session AS page_3
    FROM page_views
    WHERE next_page IS DISTINCT FROM page_id
    WINDOW session AS (PARTITION BY session_id ORDER BY position)
)
SELECT row_number() OVER (ORDER BY session_count DESC, path_count DESC, page_1, page_2, page_3)::INTEGER AS rank, *
FROM (SELECT page_1, page_2, page_3, count(DISTINCT session_id) AS session_count, count(*) AS path_count
      FROM paths
      WHERE page_3 IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 100
