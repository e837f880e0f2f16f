SELECT page_id, count(*) AS view_count,
       count(*) FILTER (position = 1) AS entry_count,
       count(*) FILTER (next_page IS NULL) AS exit_count,
       count(*) FILTER (position = 1 AND next_page IS NULL) AS bounce_count,
       count(*) FILTER (position = 1 AND ordered) AS ordering_entries
FROM (SELECT *, bool_or(kind = 'order') OVER (PARTITION BY session_id) AS ordered FROM page_views)
GROUP BY page_id
