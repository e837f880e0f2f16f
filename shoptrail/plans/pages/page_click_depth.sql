WITH RECURSIVE viewed AS (
    SELECT page_id, count(*) AS views FROM page_views GROUP BY page_id
), links AS MATERIALIZED (
    SELECT page_id, next_page
    FROM page_views
    WHERE next_page <> page_id
    GROUP BY page_id, next_page
    QUALIFY count(*) * 20 >= sum(count(*)) OVER (PARTITION BY page_id)
), walks (page_id, depth, via_page) AS (
    (SELECT page_id, 0, NULL::BIGINT FROM viewed ORDER BY views DESC, page_id LIMIT 1)
    UNION
    SELECT next_page, depth + 1, page_id FROM walks JOIN links USING (page_id)
    WHERE depth < (SELECT count(*) FROM viewed)
)
SELECT page_id, min(depth) AS depth, first(via_page ORDER BY depth, via_page) AS via_page
FROM viewed LEFT JOIN walks USING (page_id)
GROUP BY page_id
